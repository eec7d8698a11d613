WITH late AS (
    SELECT DISTINCT * FROM direct_facts ANTI JOIN birth_facts USING ({{fact_key}})
    WHERE {{is_valid_message}}
    QUALIFY message_id = min(message_id) OVER (PARTITION BY {{fact_key}}))
SELECT year, state_abbreviation, count(message_id) AS late_facts,
       (sum(births) FILTER (message_id IS NULL))::BIGINT AS old_births,
       {{seven_metrics}},
       coalesce(old_births > 200000, false) AS was_listed,
       sum(births) > 200000 AS is_listed
FROM (SELECT * FROM late UNION ALL BY NAME SELECT * FROM birth_facts)
GROUP BY year, state_abbreviation
HAVING late_facts > 0
