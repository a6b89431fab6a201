WITH stars(star, aggregated_rows, detailed_rows, units, amount) AS (
    SELECT 'route', count(DISTINCT (airlineid, sourceairportid, destairportid)), count(*),
           count(*), sum(servicecost)::DECIMAL(38, 6)
    FROM operated_routes
    UNION ALL
    SELECT 'transaction', count(DISTINCT (flightid, age, nationality)),
           count(DISTINCT (flightid, passid)), count(*), sum(totalpaid)::DECIMAL(38, 6)
    FROM kept_tickets
    UNION ALL
    SELECT 'membership', count(DISTINCT (membershiptypeid, age, joindate)),
           count(DISTINCT (membershiptypeid, passid, joindate)), count(*), sum(net_fee)
    FROM membership_sales
)
SELECT star, unnest([2, 0]) AS fact_level, unnest([aggregated_rows, detailed_rows]) AS fact_rows,
       units, coalesce(amount, 0) AS amount
FROM stars
