WITH flown AS (
    SELECT DISTINCT passid, flightid, flightdate, sourceairportid, destairportid
    FROM ticket_transactions JOIN flights USING (flightid) JOIN routes USING (routeid)
    WHERE passid IS NOT NULL AND flightdate IS NOT NULL
      AND sourceairportid IS NOT NULL AND destairportid IS NOT NULL
),
marked AS (
    SELECT *, if(sourceairportid = lag(destairportid) OVER in_order
                 AND flightdate - lag(flightdate) OVER in_order <= 21, 0, 1) AS starts_trip
    FROM flown
    WINDOW in_order AS (PARTITION BY passid ORDER BY flightdate, flightid)
),
numbered AS (
    SELECT *, (sum(starts_trip) OVER (PARTITION BY passid ORDER BY flightdate, flightid))::BIGINT
                  AS trip_number
    FROM marked
)
SELECT passid, trip_number, min(flightdate) AS start_date, max(flightdate) AS end_date,
       first(sourceairportid ORDER BY flightdate, flightid) AS origin_airportid,
       last(destairportid ORDER BY flightdate, flightid) AS final_airportid,
       count(*) AS legs, legs >= 2 AND origin_airportid = final_airportid AS round_trip
FROM numbered
GROUP BY passid, trip_number
