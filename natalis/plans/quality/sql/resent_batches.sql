WITH keys AS (SELECT DISTINCT batch_id, {{fact_key}} FROM birth_feed),
pairs AS (
    SELECT later.batch_id, earlier.batch_id AS earlier_batch_id, count(*) AS shared_keys
    FROM keys AS later JOIN keys AS earlier USING ({{fact_key}})
    WHERE earlier.batch_id < later.batch_id
    GROUP BY ALL),
contents AS (
    SELECT batch_id,
           list_sort(list(row(state, mother_education_level, {{fact_key}},
                              births, mother_average_age, average_birth_weight))) AS content
    FROM birth_feed
    GROUP BY batch_id)
SELECT pairs.*, later.content IS NOT DISTINCT FROM earlier.content AS exact_copy
FROM pairs
JOIN contents AS later ON later.batch_id = pairs.batch_id
JOIN contents AS earlier ON earlier.batch_id = pairs.earlier_batch_id
