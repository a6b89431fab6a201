SELECT flight_year, count(DISTINCT (flightid, passid)) AS fact_rows, count(*) AS tickets,
       coalesce(sum(totalpaid), 0) AS total_paid,
       count(*) FILTER (loadedat >= TIMESTAMP '2009-10-01') AS tickets_added
FROM kept_tickets
WHERE loadedat < TIMESTAMP '2009-10-01' OR flight_year = 2009
GROUP BY ALL
