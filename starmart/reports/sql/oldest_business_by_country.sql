SELECT *, rank() OVER (PARTITION BY country ORDER BY average_age DESC)::INT AS age_rank
FROM (
    SELECT source_country AS country, source_name AS name,
           count(*) AS tickets, sum(age) / count(*) AS average_age
    FROM classed_tickets
    WHERE own_class = 2 AND age IS NOT NULL
    GROUP BY ALL
)
QUALIFY age_rank <= 3
