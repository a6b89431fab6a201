-- The views that the statements of all packages may use.
WITH valid_airlines AS (
    SELECT * FROM airlines WHERE airlineid >= 0 AND coalesce(active, 'Y') IN ('Y', 'N')
),
valid_airports AS (SELECT * FROM airports WHERE airportid >= 0),
valid_routes AS (SELECT * FROM routes WHERE routeid >= 0),
valid_flights AS (SELECT * FROM flights WHERE coalesce(fare, 0) >= 0),
valid_passengers AS (SELECT * FROM passengers WHERE coalesce(age, 0) >= 0),
valid_transactions AS (
    SELECT * FROM ticket_transactions
    WHERE flightid IN (SELECT flightid FROM valid_flights)
       OR (flightid IS NULL AND EXISTS (FROM valid_flights))
),
operated_routes AS (SELECT * FROM valid_routes SEMI JOIN valid_airlines USING (airlineid)),
placed_routes AS (
    SELECT r.*, origin.name AS source_name,
           origin.city AS source_city, origin.country AS source_country,
           target.city AS dest_city, target.country AS dest_country
    FROM operated_routes r
    JOIN valid_airports origin ON origin.airportid = r.sourceairportid
    JOIN valid_airports target ON target.airportid = r.destairportid
),
banded_passengers AS (
    SELECT passid, age, nationality,
           1 + (age >= 11)::INT + (age >= 18)::INT + (age >= 61)::INT AS categoryid
    FROM valid_passengers
),
kept_tickets AS (
    SELECT *, year(flightdate)::INT AS flight_year, totalpaid - fare AS profit,
           1 + (source_country <> dest_country)::INT AS flighttypeid
    FROM ticket_transactions
    JOIN banded_passengers USING (passid)
    JOIN valid_flights USING (flightid)
    JOIN placed_routes USING (routeid)
),
classed_tickets AS (
    SELECT *,
           3 - (totalpaid >= business_fare)::INT - (totalpaid >= first_fare)::INT AS own_class,
           3 - (l0_paid >= business_fare)::INT - (l0_paid >= first_fare)::INT AS l0_class,
           3 - (l2_paid >= business_fare)::INT - (l2_paid > first_fare)::INT AS l2_class
    FROM (
        SELECT *, 1.5 * fare::DECIMAL(28, 2) AS business_fare,
               2 * fare::DECIMAL(28, 2) AS first_fare,
               sum(totalpaid) OVER (PARTITION BY flightid, passid) AS l0_paid,
               sum(totalpaid) OVER (PARTITION BY flightid, age, nationality) AS l2_paid,
               row_number() OVER (PARTITION BY flightid, passid) = 1 AS first_of_booking
        FROM kept_tickets
    )
),
priced_records AS (
    SELECT m.passid, m.membershiptypeid, m.joindate, m.enddate, membershipname, membershipfee,
           offer.promotionid, offer.discount,
           offer.startdate AS offered_from, offer.enddate AS offered_until,
           membershipfee::DECIMAL(28, 2) * (1 - offer.discount) AS net_fee
    FROM membershipjoinrecords m
    JOIN membershiptype USING (membershiptypeid)
    JOIN (
        SELECT promotionid, discount, startdate, enddate FROM promotion
        UNION ALL
        SELECT 'P6', 0::DECIMAL(5, 4), DATE '2005-01-01', DATE '2014-12-31'
    ) offer ON offer.promotionid = coalesce(m.promotion, 'P6')
),
membership_sales AS (SELECT * FROM priced_records JOIN banded_passengers USING (passid)),
membership_terms AS (
    SELECT passid, membershiptypeid, joindate, coalesce(enddate, DATE 'infinity') AS last_day
    FROM membershipjoinrecords
    WHERE passid IS NOT NULL AND joindate <= coalesce(enddate, joindate)
),
route_links AS (
    SELECT * FROM valid_routes
    WHERE sourceairportid <> destairportid
      AND sourceairportid IN (SELECT airportid FROM valid_airports)
      AND destairportid IN (SELECT airportid FROM valid_airports)
),
unknown_flight_tickets AS (
    SELECT * FROM ticket_transactions ANTI JOIN flights USING (flightid)
    WHERE flightid IS NOT NULL OR NOT EXISTS (FROM flights)
),
unknown_aircraft_flights AS (
    SELECT * FROM flights ANTI JOIN aircrafts ON aircraftid = iatacode
    WHERE (aircraftid IS NOT NULL OR NOT EXISTS (FROM aircrafts))
      AND NOT EXISTS (FROM aircrafts WHERE iatacode IS NULL)
),
repeated_airports AS (
    SELECT name, longitude, latitude, city, country, count(*) AS icao_count
    FROM airports WHERE icao IS NOT NULL
    GROUP BY ALL HAVING icao_count > 1
)
