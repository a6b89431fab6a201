SELECT promotionid, membershiptypeid, join_year,
       (grouping(promotionid) + grouping(membershiptypeid) + grouping(join_year))::INT AS rolled_up,
       count(*) AS members, coalesce(sum(membershipfee), 0) AS list_fees,
       coalesce(sum(membershipfee::DECIMAL(28, 2) * discount), 0) AS discount_given,
       count(*) FILTER (joindate < offered_from OR joindate > offered_until) AS outside_dates
FROM (SELECT *, year(joindate)::INT AS join_year FROM membership_sales)
GROUP BY ROLLUP (promotionid, membershiptypeid, join_year)
HAVING count(*) > 0
