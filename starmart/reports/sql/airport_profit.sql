WITH credits(airport, airline, profit) AS (
    SELECT sourceairportid, airlineid, profit FROM kept_tickets
    UNION ALL
    SELECT destairportid, airlineid, profit FROM kept_tickets WHERE destairportid <> sourceairportid
)
SELECT coalesce(airport::VARCHAR, 'All Airports') AS airportid,
       coalesce(airline::VARCHAR, 'All Airlines') AS airlineid,
       sum(profit) AS total_agent_profit
FROM credits
GROUP BY CUBE (airport, airline)
HAVING count(*) > 0
