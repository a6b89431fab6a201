SELECT month(joindate)::INT AS month, count(*) AS new_members
FROM membership_sales
WHERE membershiptypeid = 'M3' AND year(joindate) = 2014 AND age >= 18 AND age <= 60
GROUP BY ALL
