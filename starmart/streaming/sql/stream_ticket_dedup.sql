SELECT DISTINCT transactionid, flightid, passid, totalpaid, bookedat FROM ticket_transactions
