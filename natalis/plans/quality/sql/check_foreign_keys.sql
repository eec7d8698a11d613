SELECT message_id, 'state_abbreviation' AS column_name, state_abbreviation AS value
FROM direct_facts ANTI JOIN state_dim USING (state_abbreviation)
WHERE state_abbreviation IS NOT NULL
UNION
SELECT message_id, 'year', year::VARCHAR
FROM direct_facts ANTI JOIN year_data USING (year)
WHERE year IS NOT NULL
UNION
SELECT message_id, 'education_level_code', education_level_code::VARCHAR
FROM direct_facts ANTI JOIN education_level USING (education_level_code)
WHERE education_level_code IS NOT NULL
