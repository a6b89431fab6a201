WITH followed AS (
    SELECT passid, year(min(joindate))::INT AS cohort_year,
           unnest(generate_series(year(min(joindate)), 2014)) AS seen_year
    FROM membership_terms GROUP BY passid HAVING year(min(joindate)) >= 2005
)
SELECT cohort_year, (seen_year - cohort_year)::INT AS years_later,
       count(DISTINCT f.passid) AS cohort_size, count(DISTINCT t.passid) AS retained,
       retained / cohort_size AS retention
FROM followed f
LEFT JOIN membership_terms t
    ON t.passid = f.passid AND make_date(seen_year, 12, 31) BETWEEN joindate AND last_day
GROUP BY cohort_year, seen_year
