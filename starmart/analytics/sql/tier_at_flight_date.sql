SELECT year(flightdate)::INT AS flight_year, held AS membershiptypeid, count(*) AS tickets,
       count(DISTINCT passid) AS travellers, coalesce(sum(totalpaid), 0) AS total_paid
FROM (
    SELECT *, (
        SELECT membershiptypeid FROM membership_terms m
        WHERE m.passid = t.passid AND flightdate BETWEEN joindate AND last_day
          AND membershiptypeid IS NOT NULL
        ORDER BY joindate DESC, membershiptypeid DESC LIMIT 1
    ) AS held
    FROM ticket_transactions t JOIN flights USING (flightid)
    WHERE passid IS NOT NULL AND flightdate IS NOT NULL
)
GROUP BY ALL
