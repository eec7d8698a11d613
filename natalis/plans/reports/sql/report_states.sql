SELECT year, row_number() OVER (PARTITION BY year ORDER BY state DESC) AS position, state,
       {{seven_metrics}}
FROM {{linked_facts}}
GROUP BY year, state
HAVING sum(births) > 200000
