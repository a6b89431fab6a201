SELECT airlineid, routeid, sourceairportid, destairportid,
       (destairportid IS NOT NULL)::BIGINT AS total_incoming_routes,
       (sourceairportid IS NOT NULL)::BIGINT AS total_outgoing_routes,
       1::BIGINT AS total_number_of_routes,
       servicecost::DECIMAL(38, 2) AS total_servicecost, distance::DECIMAL(38, 2) AS total_distance
FROM operated_routes
