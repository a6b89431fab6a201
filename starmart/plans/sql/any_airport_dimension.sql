SELECT airportid, name, city, country,
       EXISTS (FROM valid_routes WHERE sourceairportid = airportid) AS is_source,
       EXISTS (FROM valid_routes WHERE destairportid = airportid) AS is_destination
FROM valid_airports
WHERE airportid IN (SELECT unnest([sourceairportid, destairportid]) FROM valid_routes)
