SELECT *, rank() OVER (rivals ORDER BY total_agent_profit DESC)::INT AS profit_rank,
       CASE WHEN sum(total_agent_profit) OVER rivals > 0
            THEN total_agent_profit::DOUBLE / (sum(total_agent_profit) OVER rivals)::DOUBLE
       END AS profit_share
FROM (
    SELECT airlineid, flight_year, routeid, count(*) AS tickets, sum(profit) AS total_agent_profit
    FROM kept_tickets WHERE profit IS NOT NULL AND flightdate IS NOT NULL
    GROUP BY ALL
)
WINDOW rivals AS (PARTITION BY airlineid, flight_year)
QUALIFY profit_rank <= 3
