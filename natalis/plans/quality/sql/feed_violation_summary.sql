WITH mentions AS {{mentions}},
flagged AS (
    SELECT batch_id,
           NOT {{is_complete}} OR ordinal IN (
               SELECT ordinal FROM mentions
               WHERE is_new AND ordinal = first_ordinal AND label IS NULL
           ) AS has_null,
           coalesce(gender NOT IN ('M', 'F'), false) AS bad_gender,
           ordinal IN (SELECT ordinal FROM {{duplicate_rows}}) AS is_duplicate,
           ordinal IN (SELECT ordinal FROM mentions WHERE label <> known_label) AS is_conflict,
           ordinal IN (SELECT ordinal FROM {{proposals}} WHERE member_key <> owner_key) AS is_taken
    FROM birth_feed)
SELECT batch_id, count(*) AS row_count,
       count(*) FILTER (has_null) AS null_rows,
       count(*) FILTER (bad_gender) AS gender_rows,
       count(*) FILTER (is_duplicate) AS duplicate_rows,
       count(*) FILTER (is_conflict) AS conflict_rows,
       count(*) FILTER (is_taken) AS taken_rows,
       count(*) FILTER (has_null OR bad_gender OR is_duplicate OR is_conflict OR is_taken)
           AS bad_rows
FROM flagged
GROUP BY batch_id
