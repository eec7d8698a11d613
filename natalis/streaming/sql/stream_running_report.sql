SELECT year, state_abbreviation, count(ordinal) AS new_facts, {{seven_metrics}},
       sum(births) > 200000 AS listed
FROM (SELECT * FROM {{counted_rows}} UNION ALL BY NAME SELECT * FROM birth_facts)
GROUP BY year, state_abbreviation
