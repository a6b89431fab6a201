SELECT passid, transactionid, bookedat, totalpaid, count(*) OVER so_far AS tickets_so_far,
       coalesce(sum(totalpaid) OVER so_far, 0) AS paid_so_far,
       coalesce(sum(totalpaid) OVER last_720_hours, 0) AS paid_30_days
FROM ticket_transactions
WHERE passid IS NOT NULL AND bookedat IS NOT NULL
WINDOW so_far AS (PARTITION BY passid ORDER BY bookedat, transactionid),
       last_720_hours AS (
           PARTITION BY passid ORDER BY epoch_us(bookedat) RANGE 720 * 3600000000 - 1 PRECEDING
       )
