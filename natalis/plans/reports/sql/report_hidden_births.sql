WITH facts AS (
    SELECT *, sum(births) OVER (PARTITION BY year, state_abbreviation) > 200000 AS listed
    FROM {{linked_facts}})
SELECT year,
       coalesce(sum(births), 0)::BIGINT AS total_births,
       count(DISTINCT state_abbreviation) FILTER (listed) AS listed_states,
       coalesce(sum(births) FILTER (listed), 0)::BIGINT AS listed_state_births,
       count(DISTINCT state_abbreviation) FILTER (NOT listed) AS hidden_states,
       coalesce(sum(births) FILTER (NOT listed), 0)::BIGINT AS hidden_state_births,
       coalesce(sum(births) FILTER (education_level_code <> -9), 0)::BIGINT
           AS listed_education_births,
       coalesce(sum(births) FILTER (education_level_code = -9), 0)::BIGINT
           AS hidden_education_births
FROM year_data LEFT JOIN facts USING (year)
GROUP BY year
