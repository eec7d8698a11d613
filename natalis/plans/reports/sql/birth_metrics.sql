SELECT state_abbreviation, state, education_level_code, mother_education_level, {{seven_metrics}}
FROM {{linked_facts}}
GROUP BY state_abbreviation, state, education_level_code, mother_education_level
