SELECT airlineid, sourceairportid, destairportid,
       count(destairportid) AS total_incoming_routes,
       count(sourceairportid) AS total_outgoing_routes,
       count(*) AS total_number_of_routes,
       sum(servicecost) AS total_servicecost, sum(distance) AS total_distance
FROM operated_routes
GROUP BY ALL
