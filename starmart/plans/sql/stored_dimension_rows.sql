SELECT 'airport' AS dimension, airportid, name, city, country, dst FROM valid_airports
UNION ALL BY NAME
SELECT 'route' AS dimension, routeid, distance, servicecost FROM valid_routes
UNION ALL BY NAME
SELECT 'flight' AS dimension, flightid, flightdate, fare FROM valid_flights
UNION ALL BY NAME
SELECT 'passenger' AS dimension, passid, age, nationality, fullname, remarks FROM valid_passengers
UNION ALL BY NAME
SELECT DISTINCT 'nationality' AS dimension, nationality FROM valid_passengers
UNION ALL BY NAME
SELECT DISTINCT 'source_country' AS dimension, country FROM valid_airports
WHERE airportid IN (SELECT sourceairportid FROM valid_routes)
UNION ALL BY NAME
SELECT DISTINCT 'dest_country' AS dimension, country FROM valid_airports
WHERE airportid IN (SELECT destairportid FROM valid_routes)
UNION ALL BY NAME
SELECT 'membership_type' AS dimension, passid, membershiptypeid, joindate, enddate,
       coalesce(promotion, 'P6') AS promotion, loadedat
FROM membershipjoinrecords
