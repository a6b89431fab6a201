WITH judged AS (
    SELECT t.transactionid, t.totalpaid, CASE
        WHEN t.flightid IS NULL THEN 'null_flight'
        WHEN f.flightid IS NULL THEN 'unknown_flight'
        WHEN f.fare < 0 THEN 'negative_fare'
        WHEN p.passid IS NULL THEN 'unknown_passenger'
        WHEN p.age < 0 THEN 'negative_age'
        WHEN f.routeid IN (SELECT routeid FROM placed_routes) THEN 'kept'
        WHEN f.routeid IN (SELECT routeid FROM operated_routes) THEN 'bad_airport'
        WHEN f.routeid IN (SELECT routeid FROM valid_routes) THEN 'bad_airline'
        ELSE 'bad_route'
    END AS outcome
    FROM ticket_transactions t
    LEFT JOIN flights f ON f.flightid = t.flightid
    LEFT JOIN passengers p ON p.passid = t.passid
)
SELECT outcome, count(transactionid) AS tickets, coalesce(sum(totalpaid), 0) AS total_paid
FROM unnest(['null_flight', 'unknown_flight', 'negative_fare', 'unknown_passenger', 'negative_age',
             'bad_route', 'bad_airline', 'bad_airport', 'kept']) outcomes(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY ALL
