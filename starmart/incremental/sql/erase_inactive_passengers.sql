WITH stored AS (
    SELECT 'passenger' AS table_name, passid, NULL::DATE AS day, 0 AS units FROM valid_passengers
    UNION ALL
    SELECT 'ticket_fact', passid, flightdate, count(*) FROM kept_tickets
    GROUP BY flightid, passid, flightdate
    UNION ALL
    SELECT 'membership_fact', passid, joindate, count(*) FROM membership_sales
    GROUP BY membershiptypeid, passid, joindate
), active AS (
    SELECT DISTINCT passid FROM stored WHERE day >= DATE '2012-01-01'
)
SELECT table_name, active.passid, count(*) AS stored_rows, sum(units)::BIGINT AS units
FROM stored LEFT JOIN active ON active.passid = stored.passid
WHERE table_name <> 'passenger' OR active.passid IS NOT NULL
GROUP BY ALL
