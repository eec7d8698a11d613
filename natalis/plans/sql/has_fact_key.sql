(state_abbreviation IS NOT NULL AND year IS NOT NULL
 AND education_level_code IS NOT NULL AND gender IS NOT NULL)
