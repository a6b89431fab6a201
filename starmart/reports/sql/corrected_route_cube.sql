SELECT if(grouping(source_city), 'Any City', source_city) AS departure_city,
       if(grouping(source_country), 'Any Country', source_country) AS departure_country,
       if(grouping(dest_city), 'Any City', dest_city) AS arrival_city,
       if(grouping(dest_country), 'Any Country', dest_country) AS arrival_country,
       grouping(source_city, source_country, dest_city, dest_country)::INT AS subtotal_mask,
       count(*) AS number_of_routes, sum(distance)::DOUBLE / count(*) AS average_distance
FROM placed_routes
GROUP BY CUBE (source_city, source_country, dest_city, dest_country)
HAVING count(*) > 0
