SELECT format('{}_{}', membershiptypeid, dense_rank() OVER versions) AS membershiptypeid,
       membershipname, passid, joindate, enddate, promotionid AS promotion,
       net_fee::DECIMAL(38, 6) AS fee, if(year(enddate) = 2014, 'Y', 'N') AS current_flag
FROM priced_records
WINDOW versions AS (PARTITION BY membershiptypeid ORDER BY joindate NULLS LAST)
