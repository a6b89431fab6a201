SELECT flightid, airlineid, passid, age, fare, flightdate AS dateid, nationality,
       sourceairportid, destairportid,
       sum(totalpaid) AS total_paid_ticket, sum(profit) AS total_agent_profit,
       count(*) AS total_passengers, source_country, dest_country
FROM kept_tickets
GROUP BY ALL
