WITH shares AS (
    SELECT *, sum(births) OVER peers AS total,
           4 * sum(births) OVER (peers ORDER BY mother_average_age) AS by_age,
           4 * sum(births) OVER (peers ORDER BY average_birth_weight) AS by_weight
    FROM birth_facts
    WHERE births > 0
    WINDOW peers AS (PARTITION BY year, gender))
SELECT year, gender, sum(births)::BIGINT AS births,
       min(mother_average_age) FILTER (by_age >= total) AS age_q1,
       min(mother_average_age) FILTER (by_age >= 2 * total) AS age_median,
       min(mother_average_age) FILTER (by_age >= 3 * total) AS age_q3,
       min(average_birth_weight) FILTER (by_weight >= total) AS weight_q1,
       min(average_birth_weight) FILTER (by_weight >= 2 * total) AS weight_median,
       min(average_birth_weight) FILTER (by_weight >= 3 * total) AS weight_q3
FROM shares
GROUP BY year, gender
