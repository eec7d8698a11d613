WITH winners AS (
    SELECT * FROM direct_facts
    WHERE {{is_valid_message}}
    QUALIFY row_number() OVER (
        PARTITION BY {{fact_key}} ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1)
SELECT {{fact_key}},
       coalesce(sent.births, stored.births) AS births,
       coalesce(sent.mother_average_age, stored.mother_average_age) AS mother_average_age,
       coalesce(sent.average_birth_weight, stored.average_birth_weight) AS average_birth_weight,
       CASE WHEN message_id IS NULL THEN 'kept'
            WHEN stored.births IS NULL THEN 'inserted'
            WHEN sent.births = stored.births AND sent.mother_average_age = stored.mother_average_age
                 AND sent.average_birth_weight = stored.average_birth_weight THEN 'confirmed'
            ELSE 'updated' END AS action,
       message_id
FROM winners AS sent FULL JOIN birth_facts AS stored USING ({{fact_key}})
