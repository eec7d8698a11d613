SELECT file_id, line_no, fields IS NULL AS malformed,
       fields[1] AS state, fields[2] AS state_abbreviation, fields[3] AS year, fields[4] AS gender,
       fields[5] AS mother_education_level, fields[6] AS education_level_code, fields[7] AS births,
       fields[8] AS mother_average_age, fields[9] AS average_birth_weight
FROM {{csv_records}}
