-- The consolidated report of all stored years.
(WITH linked AS {{linked_facts}},
 sections AS (
    SELECT year, 1 AS section_no, state AS member, 'state' AS section,
           'State: ' || state AS category, {{seven_metrics}}
    FROM linked GROUP BY year, state HAVING sum(births) > 200000
    UNION ALL
    SELECT year, 2, gender, 'gender',
           CASE gender WHEN 'F' THEN 'Gender: Female' ELSE 'Gender: Male' END, {{seven_metrics}}
    FROM linked GROUP BY year, gender
    UNION ALL
    SELECT year, 3, mother_education_level, 'education',
           'Education: ' || mother_education_level, {{seven_metrics}}
    FROM linked WHERE education_level_code <> -9 GROUP BY year, mother_education_level
    UNION ALL
    SELECT year, 4, NULL, 'total', NULL, {{seven_metrics}}
    FROM year_data LEFT JOIN linked USING (year) GROUP BY year)
 SELECT year, row_number() OVER (PARTITION BY year ORDER BY section_no, member DESC) AS position,
        * EXCLUDE (year, section_no, member)
 FROM sections)
