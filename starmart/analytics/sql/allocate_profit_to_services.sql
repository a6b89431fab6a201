WITH yearly AS (
    SELECT airlineid, flight_year, count(*) AS tickets, sum(profit)::DOUBLE AS earned
    FROM kept_tickets GROUP BY ALL
),
shares AS (SELECT *, count(*) OVER (PARTITION BY airlineid) AS n FROM provides)
SELECT flight_year, serviceid, name AS service_name, sum(tickets / n) AS allocated_tickets,
       coalesce(sum(earned / n), 0) AS allocated_profit
FROM yearly JOIN shares USING (airlineid) LEFT JOIN airline_services USING (serviceid)
GROUP BY ALL
