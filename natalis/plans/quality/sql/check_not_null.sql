SELECT ordinal, 'state_abbreviation' AS column_name FROM birth_feed WHERE state_abbreviation IS NULL
UNION ALL SELECT ordinal, 'year' FROM birth_feed WHERE year IS NULL
UNION ALL SELECT ordinal, 'education_level_code' FROM birth_feed WHERE education_level_code IS NULL
UNION ALL SELECT ordinal, 'gender' FROM birth_feed WHERE gender IS NULL
UNION ALL SELECT ordinal, 'births' FROM birth_feed WHERE births IS NULL
UNION ALL SELECT ordinal, 'mother_average_age' FROM birth_feed WHERE mother_average_age IS NULL
UNION ALL SELECT ordinal, 'average_birth_weight' FROM birth_feed WHERE average_birth_weight IS NULL
UNION ALL
SELECT ordinal, CASE dimension WHEN 'state' THEN 'state' ELSE 'mother_education_level' END
FROM {{mentions}}
WHERE is_new AND ordinal = first_ordinal AND label IS NULL
