SELECT * EXCLUDE (age)
FROM (
    SELECT flightid, airlineid, strftime(flightdate, '%d%m%Y') AS dateid, age, categoryid,
           l2_class AS classid, flighttypeid, sourceairportid, destairportid, nationality,
           sum(totalpaid) AS total_paid_ticket, sum(profit) AS total_agent_profit,
           sum(age)::BIGINT AS total_flight_ages, count(*) AS total_passengers
    FROM classed_tickets
    GROUP BY ALL
)
