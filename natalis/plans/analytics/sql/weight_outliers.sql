WITH peers AS (
    SELECT year, gender,
           list_sort(list(average_birth_weight))[(count(*) + 3) // 4] AS q1,
           list_sort(list(average_birth_weight))[(3 * count(*) + 3) // 4] AS q3
    FROM birth_facts
    GROUP BY year, gender)
SELECT {{fact_key}}, births, average_birth_weight, q1, q3,
       CASE WHEN average_birth_weight < q1 THEN 'low' ELSE 'high' END AS side
FROM birth_facts JOIN peers USING (year, gender)
WHERE average_birth_weight NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
