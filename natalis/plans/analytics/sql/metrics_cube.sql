SELECT {{fact_key}}, count(*) AS fact_count, {{seven_metrics}}
FROM birth_facts
GROUP BY CUBE ({{fact_key}})
HAVING grouping({{fact_key}}) > 0 AND count(*) > 0
