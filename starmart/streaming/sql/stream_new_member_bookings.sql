SELECT DISTINCT passid, joindate, transactionid,
       (bookedat::DATE - joindate)::INT AS days_after_joining
FROM membershipjoinrecords JOIN ticket_transactions USING (passid)
WHERE bookedat::DATE - joindate BETWEEN 0 AND 30
