SELECT *, rank() OVER (ORDER BY average_age DESC NULLS FIRST)::INT AS age_rank
FROM (
    SELECT source_name AS name, sum(age) / count(*) AS average_age
    FROM classed_tickets
    WHERE source_country = 'Australia' AND l2_class = 2
    GROUP BY ALL
)
QUALIFY age_rank <= 3
