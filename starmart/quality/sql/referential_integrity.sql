WITH checks(child_table, child_column, child_values, parent_keys) AS (
    SELECT 'routes', 'sourceairportid', list(sourceairportid::VARCHAR),
           (SELECT list(airportid::VARCHAR) FROM airports) FROM routes
    UNION ALL SELECT 'routes', 'destairportid', list(destairportid::VARCHAR),
           (SELECT list(airportid::VARCHAR) FROM airports) FROM routes
    UNION ALL SELECT 'routes', 'airlineid', list(airlineid::VARCHAR),
           (SELECT list(airlineid::VARCHAR) FROM airlines) FROM routes
    UNION ALL SELECT 'provides', 'airlineid', list(airlineid::VARCHAR),
           (SELECT list(airlineid::VARCHAR) FROM airlines) FROM provides
    UNION ALL SELECT 'provides', 'serviceid', list(serviceid::VARCHAR),
           (SELECT list(serviceid::VARCHAR) FROM airline_services) FROM provides
    UNION ALL SELECT 'flights', 'routeid', list(routeid::VARCHAR),
           (SELECT list(routeid::VARCHAR) FROM routes) FROM flights
    UNION ALL SELECT 'flights', 'aircraftid', list(aircraftid),
           (SELECT list(iatacode) FROM aircrafts) FROM flights
    UNION ALL SELECT 'ticket_transactions', 'flightid', list(flightid::VARCHAR),
           (SELECT list(flightid::VARCHAR) FROM flights) FROM ticket_transactions
    UNION ALL SELECT 'ticket_transactions', 'passid', list(passid::VARCHAR),
           (SELECT list(passid::VARCHAR) FROM passengers) FROM ticket_transactions
    UNION ALL SELECT 'membershipjoinrecords', 'passid', list(passid::VARCHAR),
           (SELECT list(passid::VARCHAR) FROM passengers) FROM membershipjoinrecords
    UNION ALL SELECT 'membershipjoinrecords', 'membershiptypeid', list(membershiptypeid),
           (SELECT list(membershiptypeid) FROM membershiptype) FROM membershipjoinrecords
    UNION ALL SELECT 'membershipjoinrecords', 'promotion', list(promotion),
           (SELECT list(promotionid) FROM promotion) FROM membershipjoinrecords
),
children AS (SELECT child_table, child_column, unnest(child_values) AS value, 1 AS one FROM checks),
parents AS (SELECT DISTINCT child_table, child_column, unnest(parent_keys) AS value FROM checks)
SELECT child_table, child_column, count(one) AS child_rows,
       count(one) - count(children.value) AS null_rows,
       count(children.value) FILTER (parents.value IS NULL) AS orphan_rows,
       count(DISTINCT children.value) FILTER (parents.value IS NULL) AS orphan_keys
FROM checks
LEFT JOIN children USING (child_table, child_column)
LEFT JOIN parents USING (child_table, child_column, value)
GROUP BY ALL
