SELECT year,
       row_number() OVER (PARTITION BY year ORDER BY mother_education_level DESC) AS position,
       education_level_code, mother_education_level, {{seven_metrics}}
FROM {{linked_facts}}
WHERE education_level_code <> -9
GROUP BY year, education_level_code, mother_education_level
