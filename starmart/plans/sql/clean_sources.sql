SELECT table_name, rows_in, rows_in - rows_kept AS rows_dropped, rows_added::BIGINT AS rows_added,
       rows_changed::BIGINT AS rows_changed, rows_kept + rows_added AS rows_out
FROM (
    SELECT 'airports', count(*), (SELECT count(*) FROM valid_airports), 0, 0 FROM airports
    UNION ALL SELECT 'airlines', count(*), (SELECT count(*) FROM valid_airlines), 0, 0 FROM airlines
    UNION ALL SELECT 'routes', count(*), (SELECT count(*) FROM valid_routes), 0, 0 FROM routes
    UNION ALL SELECT 'flights', count(*), (SELECT count(*) FROM valid_flights), 0, 0 FROM flights
    UNION ALL SELECT 'passengers', count(*), (SELECT count(*) FROM valid_passengers), 0, 0
        FROM passengers
    UNION ALL SELECT 'ticket_transactions', count(*),
        (SELECT count(*) FROM valid_transactions), 0, 0 FROM ticket_transactions
    UNION ALL SELECT 'aircrafts', count(*),
        count(*) FILTER (coalesce(wakecategory, 'L') IN ('L', 'M', 'H')), 0, 0 FROM aircrafts
    UNION ALL SELECT 'membershipjoinrecords', count(*), count(*), 0, count(*) - count(promotion)
        FROM membershipjoinrecords
    UNION ALL SELECT 'promotion', count(*), count(*), 1, 0 FROM promotion
    UNION ALL SELECT 'membershiptype', count(*), count(*), 0, 0 FROM membershiptype
    UNION ALL SELECT 'airline_services', count(*), count(*), 0, 0 FROM airline_services
    UNION ALL SELECT 'provides', count(*), count(*), 0, 0 FROM provides
) counted(table_name, rows_in, rows_kept, rows_added, rows_changed)
