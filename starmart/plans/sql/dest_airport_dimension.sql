SELECT airportid AS destairportid, name, city, country
FROM valid_airports SEMI JOIN valid_routes r ON r.destairportid = airportid
