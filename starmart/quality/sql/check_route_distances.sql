WITH located AS (
    SELECT airportid, radians(latitude) AS lat, radians(longitude) AS lon
    FROM airports WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
measured AS (
    SELECT routeid, distance,
           sin((b.lat - a.lat) / 2) ** 2
               + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2 AS h,
           2 * 6371 * asin(sqrt(if(h > 1, 1, h))) AS km
    FROM routes
    LEFT JOIN located a ON a.airportid = sourceairportid
    LEFT JOIN located b ON b.airportid = destairportid
)
SELECT routeid, distance, km AS great_circle_km, CASE
    WHEN distance IS NULL THEN 'missing'
    WHEN distance < 0 THEN 'negative'
    WHEN km IS NULL THEN 'unchecked'
    WHEN abs(distance - km) > 25 AND abs(distance - km) > km / 10 THEN 'implausible'
    ELSE 'ok'
END AS verdict
FROM measured
