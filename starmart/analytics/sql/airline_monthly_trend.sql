WITH dated AS (
    SELECT airlineid, date_trunc('month', flightdate)::DATE AS month_start, passid, totalpaid
    FROM kept_tickets WHERE flightdate IS NOT NULL
),
calendar AS (
    SELECT airlineid,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM dated GROUP BY airlineid
),
monthly AS (
    SELECT airlineid, month_start, count(passid) AS tickets,
           coalesce(sum(totalpaid), 0) AS total_paid
    FROM calendar LEFT JOIN dated USING (airlineid, month_start) GROUP BY ALL
)
SELECT *,
       sum(total_paid) OVER (PARTITION BY airlineid, year(month_start) ORDER BY month_start)
           AS year_to_date,
       avg(total_paid) OVER (by_month ROWS 2 PRECEDING) AS moving_average,
       lag(total_paid, 12) OVER by_month AS paid_year_before
FROM monthly
WINDOW by_month AS (PARTITION BY airlineid ORDER BY month_start)
