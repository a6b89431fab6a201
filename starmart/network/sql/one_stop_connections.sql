WITH legs AS (
    SELECT airlineid, sourceairportid AS start, destairportid AS stop,
           distance::DECIMAL(38, 2) AS km
    FROM valid_routes
    WHERE airlineid >= 0 AND start >= 0 AND stop >= 0 AND start <> stop AND distance > 0
)
SELECT a.airlineid, a.start AS origin_airportid, b.stop AS final_airportid,
       count(*) AS connections, count(DISTINCT a.stop) AS via_airports,
       min(a.km + b.km) AS shortest_distance,
       first(a.stop ORDER BY a.km + b.km, a.stop) AS best_via_airportid
FROM legs a
JOIN legs b ON b.airlineid = a.airlineid AND b.start = a.stop AND b.stop <> a.start
ANTI JOIN legs direct
    ON direct.airlineid = a.airlineid AND direct.start = a.start AND direct.stop = b.stop
GROUP BY ALL
