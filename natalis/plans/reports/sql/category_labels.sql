WITH linked AS {{linked_facts}}
SELECT year, 'state' AS section, 'State: ' || state AS category, count(*) AS fact_count
FROM linked GROUP BY year, state
UNION ALL
SELECT year, 'gender', CASE gender WHEN 'F' THEN 'Gender: Female' ELSE 'Gender: Male' END, count(*)
FROM linked GROUP BY year, gender
UNION ALL
SELECT year, 'education', 'Education: ' || mother_education_level, count(*)
FROM linked WHERE education_level_code <> -9 GROUP BY year, mother_education_level
