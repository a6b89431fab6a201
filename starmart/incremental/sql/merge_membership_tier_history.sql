WITH winners AS (
    SELECT passid, joindate, membershiptypeid FROM membershipjoinrecords
    WHERE passid IS NOT NULL AND joindate IS NOT NULL AND membershiptypeid IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY passid, joindate ORDER BY loadedat DESC, membershiptypeid DESC
    )
),
changes AS (
    SELECT * FROM winners
    QUALIFY membershiptypeid
        IS DISTINCT FROM lag(membershiptypeid) OVER (PARTITION BY passid ORDER BY joindate)
)
SELECT passid, (row_number() OVER in_order)::INT AS version_number, membershiptypeid,
       joindate AS valid_from, lead(joindate) OVER in_order - 1 AS valid_to,
       if(lead(joindate) OVER in_order IS NULL, 'Y', 'N') AS current_flag
FROM changes
WINDOW in_order AS (PARTITION BY passid ORDER BY joindate)
