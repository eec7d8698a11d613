WITH sent AS (
    SELECT *, (births, mother_average_age, average_birth_weight) AS measures
    FROM (SELECT * FROM birth_facts
          UNION BY NAME SELECT * FROM direct_facts WHERE {{is_valid_message}})),
changes AS (
    SELECT * FROM sent
    QUALIFY measures IS DISTINCT FROM lag(measures) OVER (
        PARTITION BY {{fact_key}} ORDER BY sent_at NULLS FIRST, message_id NULLS FIRST))
SELECT {{fact_key}}, row_number() OVER in_order AS version,
       births, mother_average_age, average_birth_weight, message_id, sent_at AS valid_from,
       lead(sent_at) OVER in_order AS valid_to, lead(1) OVER in_order IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY {{fact_key}} ORDER BY sent_at NULLS FIRST, message_id NULLS FIRST)
