SELECT {{fact_key}}, message_id, births, mother_average_age, average_birth_weight,
       count(*) OVER (PARTITION BY {{fact_key}}) AS versions
FROM (SELECT DISTINCT * FROM direct_facts)
WHERE {{is_complete}} AND gender IN ('M', 'F')
QUALIFY row_number() OVER (
    PARTITION BY {{fact_key}} ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
