WITH month_ends AS (
    SELECT transactionid, date_trunc('month', loadedat)::DATE AS close_month,
           {'flightid': flightid, 'passid': passid, 'bookedat': bookedat, 'paid': totalpaid} AS new
    FROM ticket_transactions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transactionid, close_month
        ORDER BY loadedat DESC, totalpaid DESC NULLS LAST, flightid DESC NULLS LAST,
                 passid DESC NULLS LAST, bookedat DESC NULLS LAST
    )
), closes AS (
    SELECT *, lag(new) OVER (PARTITION BY transactionid ORDER BY close_month) AS old FROM month_ends
)
SELECT transactionid, close_month, if(old IS NULL, 'sale', 'correction') AS entry,
       new.flightid, new.passid, new.bookedat, new.paid AS amount
FROM closes WHERE old IS DISTINCT FROM new
UNION ALL
SELECT transactionid, close_month, 'reversal', old.flightid, old.passid, old.bookedat, -old.paid
FROM closes WHERE old IS DISTINCT FROM new AND old IS NOT NULL
