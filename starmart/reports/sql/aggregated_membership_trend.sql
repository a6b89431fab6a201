WITH monthly AS (
    SELECT month(joindate)::INT AS month, (sum(net_fee) * 1000000)::HUGEINT AS millionths
    FROM membership_sales
    WHERE membershiptypeid = 'M3' AND year(joindate) = 2009
    GROUP BY ALL
),
amounts AS (
    SELECT month, [millionths, sum(millionths) OVER (ORDER BY month),
                   sum(millionths) OVER recent // count(millionths) OVER recent] AS exact
    FROM monthly
    WINDOW recent AS (ORDER BY month ROWS 1 PRECEDING)
),
printed AS (
    SELECT month, [sign(x) * ((abs(x) + 500000) // 1000000) FOR x IN exact] AS whole,
           [if(abs(x) >= 1e10, repeat('#', 14), lpad(format('{:,}', x::BIGINT), 14, ' '))
            FOR x IN whole] AS texts
    FROM amounts
)
SELECT month, texts[1] AS total_membershipsales, texts[2] AS cumulative_sales,
       texts[3] AS moving_sales_avg
FROM printed
