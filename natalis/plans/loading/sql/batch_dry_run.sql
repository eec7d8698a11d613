-- Up to a batch's first bad row all rows have passed, so what it holds is what came first in it.
WITH fed AS (
    SELECT batch_id, ordinal, dimension, member_key, label
    FROM {{mentions}} JOIN birth_feed USING (ordinal)),
members AS (
    SELECT ordinal, fed.dimension, fed.member_key, fed.label,
           coalesce(by_key.label, first(fed.label) OVER (
               PARTITION BY batch_id, fed.dimension, fed.member_key ORDER BY ordinal
           )) AS held_label,
           coalesce(by_label.member_key, first(fed.member_key) OVER (
               PARTITION BY batch_id, fed.dimension, fed.label ORDER BY ordinal)) AS held_key
    FROM fed
    LEFT JOIN {{stored_members}} AS by_key
        ON by_key.dimension = fed.dimension AND by_key.member_key = fed.member_key
    LEFT JOIN {{stored_members}} AS by_label
        ON by_label.dimension = fed.dimension AND by_label.label = fed.label),
sound AS (
    SELECT ordinal, dimension FROM members
    WHERE held_label IS NOT NULL
      AND (label IS NULL OR (label = held_label AND member_key = held_key))),
checked AS (
    SELECT batch_id, ordinal,
           CASE WHEN gender NOT IN ('M', 'F') THEN 'gender'
                WHEN ordinal NOT IN (SELECT ordinal FROM sound WHERE dimension = 'state')
                    THEN 'state'
                WHEN year IS NULL THEN 'year'
                WHEN ordinal NOT IN (SELECT ordinal FROM sound WHERE dimension = 'education')
                    THEN 'education'
                WHEN NOT {{is_complete}} THEN 'null_value'
                WHEN stored OR ordinal > min(ordinal) OVER (PARTITION BY batch_id, {{fact_key}})
                    THEN 'duplicate_key'
           END AS failed
    FROM birth_feed
    LEFT JOIN (SELECT {{fact_key}}, true AS stored FROM birth_facts) USING ({{fact_key}}))
SELECT batch_id, count(*) AS row_count, count(failed) = 0 AS would_load,
       min(ordinal) FILTER (failed IS NOT NULL) AS first_bad_ordinal,
       arg_min(failed, ordinal) AS failed_check
FROM checked
GROUP BY batch_id
