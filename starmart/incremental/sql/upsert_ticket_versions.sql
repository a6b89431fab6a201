SELECT transactionid, flightid, passid, totalpaid, bookedat, loadedat,
       min(loadedat) OVER sale AS first_loadedat, count(*) OVER sale AS deliveries
FROM ticket_transactions
WINDOW sale AS (PARTITION BY transactionid)
QUALIFY 1 = row_number() OVER (
    sale ORDER BY loadedat DESC, totalpaid DESC NULLS LAST, flightid DESC NULLS LAST,
                  passid DESC NULLS LAST, bookedat DESC NULLS LAST
)
