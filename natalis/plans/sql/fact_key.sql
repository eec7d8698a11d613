state_abbreviation, year, education_level_code, gender
