SELECT ordinal, member_key::BIGINT AS education_level_code, label AS mother_education_level,
       known_label,
       'Education level code ' || member_key || ' does not match education level ' || label
           || '. Previous education level was ' || known_label AS message
FROM {{mentions}}
WHERE dimension = 'education' AND label <> known_label
