WITH terms AS (
    SELECT membershiptypeid, joindate, greatest(joindate, enddate) AS final_day, net_fee,
           net_fee::DOUBLE / (final_day - joindate + 1) AS daily
    FROM membership_sales WHERE joindate IS NOT NULL AND net_fee IS NOT NULL
), term_months AS (
    SELECT *, unnest(generate_series(date_trunc('month', joindate), final_day, INTERVAL 1 MONTH))::DATE
              AS month_start
    FROM terms
), calendar AS (
    SELECT membershiptypeid,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
           AS month_start
    FROM term_months GROUP BY membershiptypeid
)
SELECT membershiptypeid, month_start,
       coalesce(sum(net_fee) FILTER (joindate >= month_start), 0)::DECIMAL(38, 6) AS billed,
       coalesce(fsum(daily * (least(final_day, last_day(month_start))
                              - greatest(joindate, month_start) + 1)), 0) AS earned,
       coalesce(fsum(daily * greatest(final_day - last_day(month_start), 0)), 0) AS deferred
FROM calendar LEFT JOIN term_months USING (membershiptypeid, month_start)
GROUP BY ALL
