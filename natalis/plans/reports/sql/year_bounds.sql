SELECT state_abbreviation,
       (SELECT min(year) FROM year_data) AS first_year,
       (SELECT max(year) FROM year_data) AS last_year,
       min(year) AS first_fact_year, max(year) AS last_fact_year
FROM {{linked_facts}}
GROUP BY state_abbreviation
