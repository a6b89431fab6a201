WITH cells(table_name, column_name, value) AS (
    SELECT 'ticket_transactions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ticket_transactions)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'membershipjoinrecords', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM membershipjoinrecords)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'passengers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM passengers)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'flights', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM flights) UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'routes', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM routes) UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
),
declared(table_name, column_name, column_type) AS (
    SELECT 'ticket_transactions', column_name, column_type FROM (DESCRIBE ticket_transactions)
    UNION ALL SELECT 'membershipjoinrecords', column_name, column_type
        FROM (DESCRIBE membershipjoinrecords)
    UNION ALL SELECT 'passengers', column_name, column_type FROM (DESCRIBE passengers)
    UNION ALL SELECT 'flights', column_name, column_type FROM (DESCRIBE flights)
    UNION ALL SELECT 'routes', column_name, column_type FROM (DESCRIBE routes)
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       CASE WHEN regexp_matches(column_type, 'INT|DECIMAL')
            THEN coalesce(sum(n) FILTER (value LIKE '-%'), 0)::BIGINT END AS negative_count
FROM declared
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
