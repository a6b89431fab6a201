WITH calendar AS (
    SELECT membershiptypeid, last_day(unnest(
        generate_series(DATE '2004-12-01', DATE '2014-12-01', INTERVAL 1 MONTH))) AS month_end
    FROM membershiptype
),
active AS (
    SELECT DISTINCT membershiptypeid, month_end, passid
    FROM calendar JOIN membership_terms USING (membershiptypeid)
    WHERE month_end BETWEEN joindate AND last_day
),
compared AS (
    SELECT membershiptypeid, month_end, active.passid AS member_now, earlier.passid AS member_before
    FROM active
    FULL JOIN (SELECT * REPLACE (last_day(month_end + 1) AS month_end) FROM active) earlier
        USING (membershiptypeid, month_end, passid)
)
SELECT membershiptypeid, month_end, count(member_now) AS active_members,
       count(member_now) FILTER (member_before IS NULL) AS gained,
       count(member_before) FILTER (member_now IS NULL) AS lost
FROM calendar LEFT JOIN compared USING (membershiptypeid, month_end)
WHERE year(month_end) >= 2005
GROUP BY ALL
