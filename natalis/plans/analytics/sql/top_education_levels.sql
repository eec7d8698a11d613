WITH levels AS (
    SELECT year, state_abbreviation, education_level_code, sum(births)::BIGINT AS level_births,
           sum(sum(births)) OVER (PARTITION BY year, state_abbreviation) AS total
    FROM birth_facts
    GROUP BY year, state_abbreviation, education_level_code)
SELECT year, state_abbreviation,
       row_number() OVER (PARTITION BY year, state_abbreviation
                          ORDER BY level_births DESC, education_level_code) AS position,
       education_level_code, mother_education_level, level_births AS births,
       CASE WHEN total > 0 THEN level_births / total END AS share
FROM levels LEFT JOIN education_level USING (education_level_code)
WHERE education_level_code <> -9
QUALIFY position <= 3
