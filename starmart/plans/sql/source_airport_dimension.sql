SELECT airportid AS sourceairportid, name, city, country
FROM valid_airports SEMI JOIN valid_routes r ON r.sourceairportid = airportid
