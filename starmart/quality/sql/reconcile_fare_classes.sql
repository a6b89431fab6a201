SELECT own_class, l0_class, l2_class, count(*) AS tickets, sum(totalpaid) AS total_paid
FROM classed_tickets
GROUP BY ALL
