SELECT *, sum(monthly_sales) OVER (
              PARTITION BY membershiptypeid, year(month_start) ORDER BY month_start
          ) AS cumulative_sales
FROM (
    SELECT membershiptypeid, date_trunc('month', joindate)::DATE AS month_start,
           count(*) AS new_members, coalesce(sum(net_fee), 0) AS monthly_sales
    FROM membership_sales WHERE joindate IS NOT NULL
    GROUP BY ALL
)
