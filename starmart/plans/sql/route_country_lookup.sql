SELECT routeid, origin.country AS source_country, target.country AS dest_country
FROM valid_routes
JOIN valid_airports origin ON origin.airportid = sourceairportid
JOIN valid_airports target ON target.airportid = destairportid
