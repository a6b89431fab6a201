SELECT transactionid, flightid, passid, totalpaid, bookedat, loadedat FROM valid_transactions
