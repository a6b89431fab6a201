WITH RECURSIVE measured AS (SELECT * FROM route_links WHERE distance > 0),
hub AS (
    SELECT sourceairportid FROM measured
    GROUP BY ALL ORDER BY count(*) DESC, sourceairportid LIMIT 1
),
best(airportid, way) USING KEY (airportid) AS (
    SELECT sourceairportid, {km: 0::DECIMAL(38, 2), legs: 0, previous: NULL::BIGINT} FROM hub
    UNION ALL
    SELECT offer.*
    FROM (
        SELECT destairportid,
               min({km: way.km + distance, legs: way.legs + 1, previous: airportid}) AS way
        FROM best JOIN measured ON sourceairportid = airportid
        GROUP BY ALL
    ) offer
    LEFT JOIN recurring.best known ON known.airportid = destairportid
    WHERE known.airportid IS NULL OR offer.way < known.way
)
SELECT airportid, way.km AS shortest_distance, way.legs AS legs, way.previous AS previous_airportid
FROM best
