-- The facts that are in all three dimensions, with their labels.
(SELECT * FROM birth_facts
 JOIN state_dim USING (state_abbreviation)
 JOIN year_data USING (year)
 JOIN education_level USING (education_level_code))
