-- A spell starts on a join date whose eve no term covers.
WITH starts AS (
    SELECT DISTINCT passid, joindate AS spell_start FROM membership_terms t
    WHERE NOT EXISTS (
        FROM membership_terms earlier
        WHERE earlier.passid = t.passid
          AND t.joindate - 1 BETWEEN earlier.joindate AND earlier.last_day
    )
),
merged AS (
    SELECT t.passid, spell_start, nullif(max(last_day), DATE 'infinity') AS spell_end,
           count(*) AS terms
    FROM membership_terms t ASOF JOIN starts s ON t.passid = s.passid AND joindate >= spell_start
    GROUP BY ALL
)
SELECT *, (spell_start - lag(spell_end) OVER (PARTITION BY passid ORDER BY spell_start) - 1)::INT
              AS gap_days
FROM merged
