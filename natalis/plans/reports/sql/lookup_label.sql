SELECT education_level_code, count(DISTINCT message_id) AS messages, mother_education_level
FROM direct_facts LEFT JOIN education_level USING (education_level_code)
WHERE education_level_code IS NOT NULL
GROUP BY education_level_code, mother_education_level
