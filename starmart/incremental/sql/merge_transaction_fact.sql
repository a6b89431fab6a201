SELECT flightid, age, nationality, l2_class AS classid,
       sum(totalpaid) AS total_paid_ticket, sum(profit) AS total_agent_profit,
       sum(age)::BIGINT AS total_flight_ages, count(*) AS total_passengers
FROM classed_tickets
GROUP BY ALL
