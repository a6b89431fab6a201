WITH departing AS (FROM valid_airports SEMI JOIN valid_routes ON airportid = sourceairportid),
arriving AS (FROM valid_airports SEMI JOIN valid_routes ON airportid = destairportid),
days_flown AS (SELECT DISTINCT flightdate FROM valid_flights)
SELECT 'source_airport' AS dimension, count(*) AS row_count FROM departing
UNION ALL SELECT 'dest_airport', count(*) FROM arriving
UNION ALL SELECT 'source_country', count(*) FROM (SELECT DISTINCT country FROM departing)
UNION ALL SELECT 'dest_country', count(*) FROM (SELECT DISTINCT country FROM arriving)
UNION ALL SELECT 'airport', count(*) FROM valid_airports
UNION ALL SELECT 'route', count(*) FROM valid_routes
UNION ALL SELECT 'flight', count(*) FROM valid_flights
UNION ALL SELECT 'passenger', count(*) FROM valid_passengers
UNION ALL SELECT 'service', count(*) FROM airline_services
UNION ALL SELECT 'service_bridge', count(*) FROM provides
UNION ALL SELECT 'membership_type', count(*) FROM membershipjoinrecords
UNION ALL SELECT 'airline', count(*) FROM valid_airlines SEMI JOIN provides USING (airlineid)
UNION ALL SELECT 'membership_history', count(*) FROM priced_records
UNION ALL SELECT 'nationality', count(*) FROM (SELECT DISTINCT nationality FROM valid_passengers)
UNION ALL SELECT 'flight_date_l0', count(*) FROM days_flown
UNION ALL SELECT 'flight_date_l2', count(*) FROM days_flown
UNION ALL VALUES ('age_category', 4), ('flight_type', 2), ('flight_class', 3)
