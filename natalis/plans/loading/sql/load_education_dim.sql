SELECT education_level_code, mother_education_level, NULL::BIGINT AS first_ordinal
FROM education_level
UNION ALL
SELECT member_key::BIGINT, label, ordinal FROM {{proposals}}
WHERE dimension = 'education' AND member_key = owner_key
