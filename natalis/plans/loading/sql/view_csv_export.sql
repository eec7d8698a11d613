SELECT {{fact_key}},
       array_to_string(
           [CASE WHEN regexp_full_match(field, '[^,"\r\n]+') THEN field
                 ELSE '"' || replace(field, '"', '""') || '"' END
            FOR field IN [state, state_abbreviation, year::VARCHAR, gender, mother_education_level,
                          education_level_code::VARCHAR, births::VARCHAR,
                          mother_average_age::VARCHAR, average_birth_weight::VARCHAR]],
           ',') AS line
FROM {{linked_facts}}
