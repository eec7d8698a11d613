WITH stored AS (
    SELECT year, state_abbreviation, sum(births) AS total FROM birth_facts GROUP BY ALL),
running AS (
    SELECT year, state_abbreviation, coalesce(total, 0)::BIGINT AS stored_births, ordinal,
           (stored_births + sum(births) OVER (
               PARTITION BY year, state_abbreviation ORDER BY ordinal))::BIGINT AS running_births
    FROM {{counted_rows}} LEFT JOIN stored USING (year, state_abbreviation))
SELECT * FROM running
WHERE stored_births <= 200000 AND running_births > 200000
QUALIFY ordinal = min(ordinal) OVER (PARTITION BY year, state_abbreviation)
