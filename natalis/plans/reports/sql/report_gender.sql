SELECT year, row_number() OVER (PARTITION BY year ORDER BY gender DESC) AS position, gender,
       CASE gender WHEN 'F' THEN 'Gender: Female' ELSE 'Gender: Male' END AS category,
       {{seven_metrics}}
FROM {{linked_facts}}
GROUP BY year, gender
