SELECT date_trunc('month', loadedat)::DATE AS load_month,
       CASE WHEN t.flightid IS NOT NULL AND f.flightid IS NULL THEN 'unknown_flight'
            WHEN fare < 0 THEN 'negative_fare'
            ELSE 'accepted' END AS outcome,
       count(*) AS tickets, coalesce(sum(totalpaid), 0) AS total_paid
FROM ticket_transactions t LEFT JOIN flights f ON f.flightid = t.flightid
GROUP BY ALL
