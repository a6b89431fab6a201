WITH RECURSIVE ties(airlineid, one, other) AS (
    SELECT airlineid, sourceairportid, destairportid FROM route_links WHERE airlineid IS NOT NULL
    UNION
    SELECT airlineid, destairportid, sourceairportid FROM route_links WHERE airlineid IS NOT NULL
),
reached(airlineid, airportid, start) AS (
    SELECT airlineid, one, one FROM ties
    UNION
    SELECT r.airlineid, other, start
    FROM reached r JOIN ties t ON t.airlineid = r.airlineid AND one = airportid AND other > start
)
SELECT airlineid, airportid, min(start) AS component_id,
       count(*) OVER (PARTITION BY airlineid, min(start)) AS component_size
FROM reached
GROUP BY airlineid, airportid
