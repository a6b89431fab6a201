WITH RECURSIVE seats AS (
    SELECT DISTINCT passid, min(passid) OVER (PARTITION BY flightid, bookedat) AS host
    FROM ticket_transactions
    WHERE passid IS NOT NULL AND flightid IS NOT NULL AND bookedat IS NOT NULL
),
ties(one, other) AS (SELECT passid, host FROM seats UNION SELECT host, passid FROM seats),
lowest(passid, group_id) USING KEY (passid) AS (
    SELECT DISTINCT passid, passid FROM ticket_transactions WHERE passid IS NOT NULL
    UNION ALL
    SELECT other, min(changed.group_id)
    FROM lowest changed
    JOIN ties ON one = changed.passid
    JOIN recurring.lowest known ON known.passid = other AND changed.group_id < known.group_id
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest
