SELECT DISTINCT flightdate, strftime(flightdate, '%d%m%Y') AS dateid,
       strftime(flightdate, '%d') AS day, strftime(flightdate, '%m') AS month,
       strftime(flightdate, '%Y') AS year
FROM valid_flights
