WITH levels AS (
    SELECT year, education_level_code, 'Education: ' || mother_education_level AS category,
           {{seven_metrics}}
    FROM {{linked_facts}}
    WHERE education_level_code <> -9
    GROUP BY year, education_level_code, mother_education_level)
SELECT year, row_number() OVER (PARTITION BY year ORDER BY education_level_code) AS position,
       education_level_code,
       '---- ' || category || repeat(' ', 80 - length(category)) || {{printed_metrics}} AS line
FROM levels
