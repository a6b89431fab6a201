WITH marked AS (
    SELECT *, if(bookedat <= lag(bookedat) OVER (PARTITION BY passid ORDER BY bookedat)
                             + INTERVAL 30 MINUTES, 0, 1) AS opens
    FROM ticket_transactions WHERE passid IS NOT NULL AND bookedat IS NOT NULL
)
SELECT passid, min(bookedat) AS session_start, max(bookedat) AS session_end,
       count(*) AS tickets, coalesce(sum(totalpaid), 0) AS total_paid
FROM (SELECT *, sum(opens) OVER (PARTITION BY passid ORDER BY bookedat) AS number FROM marked)
GROUP BY passid, number
