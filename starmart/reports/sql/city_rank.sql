SELECT *, dense_rank() OVER (PARTITION BY country ORDER BY total_incoming_routes DESC)::INT
              AS city_rank
FROM (
    SELECT country, city, count(*) AS total_incoming_routes
    FROM operated_routes JOIN valid_airports ON airportid = destairportid
    GROUP BY ALL
)
