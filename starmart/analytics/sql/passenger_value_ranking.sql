WITH worth AS (
    SELECT passid, coalesce(earned, 0) AS ticket_profit, coalesce(fees, 0) AS membership_sales,
           coalesce(earned, 0)::DECIMAL(38, 6) + coalesce(fees, 0) AS total_value
    FROM valid_passengers
    LEFT JOIN (SELECT passid, sum(profit) AS earned FROM kept_tickets GROUP BY ALL) USING (passid)
    LEFT JOIN (SELECT passid, sum(net_fee) AS fees FROM membership_sales GROUP BY ALL)
        USING (passid)
)
SELECT *, rank() OVER by_value AS value_rank, sum(total_value) OVER by_value AS cumulative_value
FROM worth
WINDOW by_value AS (ORDER BY total_value DESC)
