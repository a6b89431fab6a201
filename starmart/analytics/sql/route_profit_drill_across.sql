WITH sold AS (
    SELECT routeid, count(*) AS route_tickets, count(DISTINCT flightid) AS route_flights,
           sum(profit) AS route_profit
    FROM kept_tickets GROUP BY ALL
)
SELECT airlineid, sourceairportid, destairportid, count(*) AS number_of_routes,
       coalesce(sum(servicecost), 0) AS total_servicecost,
       coalesce(sum(route_tickets), 0)::BIGINT AS tickets,
       coalesce(sum(route_flights), 0)::BIGINT AS flights_sold,
       coalesce(sum(route_profit), 0) AS total_agent_profit,
       total_agent_profit::DOUBLE / nullif(total_servicecost, 0)::DOUBLE AS profit_to_cost
FROM operated_routes LEFT JOIN sold USING (routeid)
GROUP BY airlineid, sourceairportid, destairportid
