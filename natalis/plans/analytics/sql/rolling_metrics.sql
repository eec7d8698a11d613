SELECT state_abbreviation, education_level_code, last_year AS year,
       count(DISTINCT birth_facts.year) AS years_present, {{seven_metrics}}
FROM (SELECT DISTINCT state_abbreviation, education_level_code, year AS last_year FROM birth_facts)
JOIN birth_facts USING (state_abbreviation, education_level_code)
WHERE birth_facts.year BETWEEN last_year - 4 AND last_year
GROUP BY state_abbreviation, education_level_code, last_year
