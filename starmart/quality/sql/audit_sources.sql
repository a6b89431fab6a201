WITH aircraft_probes AS (
    SELECT count(*) FILTER (NOT list_contains(['L', 'M', 'H'], wakecategory)) AS wake_category,
           count(*) - count(model) AS aircraft_model
    FROM aircrafts
),
airline_probes AS (
    SELECT count(*) FILTER (airlineid < 0) AS negative_airline_id,
           count(*) FILTER (country = 'Unknown') AS unknown_country,
           count(*) - count(iatacode) AS airline_iata,
           count(*) - count(icao) AS airline_icao,
           count(*) - count(callsign) AS airline_callsign
    FROM airlines
),
airport_probes AS (
    SELECT count(*) FILTER (name = 'Goroka') AS airport_by_name,
           count(*) - count(iata_faacode) AS airport_iata,
           count(*) - count(icao) AS airport_icao
    FROM airports
)
SELECT 'orphan_transactions' AS probe, count(*) AS findings FROM unknown_flight_tickets
UNION ALL SELECT 'orphan_flights', count(*) FROM unknown_aircraft_flights
UNION ALL SELECT 'duplicate_airports', count(*) FROM repeated_airports
UNION ALL SELECT 'negative_fare', count(*) FILTER (fare < 0) FROM flights
UNION ALL SELECT 'negative_age', count(*) FILTER (age < 0) FROM passengers
UNION ALL SELECT 'negative_distance', count(*) FILTER (distance < 0) FROM routes
UNION ALL FROM (UNPIVOT aircraft_probes ON COLUMNS(*))
UNION ALL FROM (UNPIVOT airline_probes ON COLUMNS(*))
UNION ALL FROM (UNPIVOT airport_probes ON COLUMNS(*))
