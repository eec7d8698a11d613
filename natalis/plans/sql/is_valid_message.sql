({{is_complete}} AND gender IN ('M', 'F')
 AND state_abbreviation IN (SELECT state_abbreviation FROM state_dim)
 AND year IN (SELECT year FROM year_data)
 AND education_level_code IN (SELECT education_level_code FROM education_level))
