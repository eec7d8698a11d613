SELECT state, state_abbreviation, year, gender, mother_education_level, education_level_code,
       births, mother_average_age, average_birth_weight
FROM {{linked_facts}}
