SELECT if(grouping(source_city), 'Any City', source_city) AS departure_city,
       if(grouping(source_country), 'Any Country', source_country) AS departure_country,
       if(grouping(dest_city), 'Any City', dest_city) AS arrival_city,
       departure_country AS arrival_country,
       count(*) AS number_of_routes,
       sum(distance)::DOUBLE / count(DISTINCT (airlineid, sourceairportid, destairportid))
           FILTER (distance IS NOT NULL) AS average_distance
FROM placed_routes
GROUP BY CUBE (source_city, source_country, dest_city, dest_country)
HAVING count(*) > 0
