-- The stored keys and labels of both dimensions.
(SELECT 'state' AS dimension, state_abbreviation AS member_key, state AS label FROM state_dim
 UNION ALL
 SELECT 'education', education_level_code::VARCHAR, mother_education_level FROM education_level)
