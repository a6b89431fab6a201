SELECT bookedat::DATE AS booking_date, airlineid, count(*) FILTER (NOT late) AS tickets,
       coalesce(sum(totalpaid) FILTER (NOT late), 0) AS total_paid,
       coalesce(sum(totalpaid - fare) FILTER (NOT late), 0) AS total_agent_profit,
       count(*) FILTER (late) AS late_tickets
FROM (SELECT *, loadedat > bookedat + INTERVAL 168 HOURS AS late FROM ticket_transactions)
JOIN valid_flights USING (flightid)
JOIN routes USING (routeid)
WHERE bookedat IS NOT NULL AND airlineid IS NOT NULL
GROUP BY ALL
