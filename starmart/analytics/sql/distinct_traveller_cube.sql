SELECT flight_year, source_country, dest_country AS destination_country, subtotal_mask,
       sum(bought)::BIGINT AS tickets, count(*) AS travellers,
       count(*) FILTER (flown >= 2) AS repeat_travellers
FROM (
    SELECT flight_year, source_country, dest_country,
           grouping(flight_year, source_country, dest_country)::INT AS subtotal_mask,
           count(*) AS bought, count(DISTINCT flightid) AS flown
    FROM kept_tickets
    GROUP BY passid, CUBE (flight_year, source_country, dest_country)
)
GROUP BY ALL
