SELECT membershiptypeid, passid, age, joindate,
       count(*) AS total_members, sum(net_fee) AS total_membershipsales
FROM membership_sales
GROUP BY ALL
