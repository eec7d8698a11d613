WITH messages AS (SELECT DISTINCT *, {{is_valid_message}} AS valid FROM direct_facts)
SELECT message_id,
       CASE WHEN gender NOT IN ('M', 'F') THEN 'gender'
            WHEN NOT {{is_complete}} THEN 'null_value'
            WHEN stored
                OR message_id > min(message_id) FILTER (valid) OVER (PARTITION BY {{fact_key}})
                THEN 'duplicate_key'
            WHEN NOT valid THEN 'no_parent'
            ELSE 'inserted' END AS outcome
FROM messages
LEFT JOIN (SELECT {{fact_key}}, true AS stored FROM birth_facts) USING ({{fact_key}})
