WITH year_facts AS (
    SELECT state, state_abbreviation, year, gender, mother_education_level, education_level_code,
           births, mother_average_age, average_birth_weight
    FROM {{linked_facts}}
    WHERE year = 2020)
SELECT 'year' AS slice, * FROM year_facts
UNION ALL SELECT 'state', * FROM year_facts WHERE state = 'Velmorra'
UNION ALL SELECT 'gender', * FROM year_facts WHERE gender = 'F'
UNION ALL SELECT 'education', * FROM year_facts WHERE education_level_code = 3
