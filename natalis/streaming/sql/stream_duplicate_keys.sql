WITH arrived AS (
    SELECT {{fact_key}}, ordinal,
           concat(births, '/', mother_average_age, '/', average_birth_weight) AS measures,
           first(measures) OVER (PARTITION BY {{fact_key}} ORDER BY ordinal) AS first_measures
    FROM birth_feed
    WHERE {{has_fact_key}})
SELECT {{fact_key}}, count(*) AS arrivals, min(ordinal) AS first_ordinal,
       max(ordinal) AS last_ordinal, count(*) FILTER (measures <> first_measures) AS restated
FROM arrived
GROUP BY {{fact_key}}
HAVING count(*) > 1
