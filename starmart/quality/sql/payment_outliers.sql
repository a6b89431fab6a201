WITH payments AS (
    SELECT transactionid, routeid, totalpaid
    FROM ticket_transactions JOIN flights USING (flightid)
    WHERE totalpaid IS NOT NULL
),
quartiles AS (
    SELECT routeid, list_sort(list(totalpaid))[ceil(count(*) / 4)::BIGINT] AS lower_quartile,
           list_sort(list(totalpaid))[ceil(3 * count(*) / 4)::BIGINT] AS upper_quartile
    FROM payments GROUP BY routeid HAVING count(*) >= 20
)
SELECT * FROM payments JOIN quartiles USING (routeid)
WHERE greatest(lower_quartile - totalpaid, totalpaid - upper_quartile)
      > 3 * (upper_quartile - lower_quartile)
