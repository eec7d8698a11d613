WITH latest AS (
    SELECT * FROM birth_feed
    WHERE {{has_fact_key}}
    QUALIFY ordinal = max(ordinal) OVER (PARTITION BY {{fact_key}})),
compared AS (
    SELECT year, state_abbreviation, fed.births::BIGINT - stored.births AS difference,
           CASE WHEN fed.ordinal IS NULL THEN 'stored_only'
                WHEN stored.births IS NULL THEN 'feed_only'
                WHEN fed.births = stored.births
                     AND fed.mother_average_age = stored.mother_average_age
                     AND fed.average_birth_weight = stored.average_birth_weight THEN 'same'
                ELSE 'changed' END AS status
    FROM latest AS fed FULL JOIN birth_facts AS stored USING ({{fact_key}}))
SELECT year, state_abbreviation,
       count(*) FILTER (status = 'stored_only') AS stored_only,
       count(*) FILTER (status = 'feed_only') AS feed_only,
       count(*) FILTER (status = 'same') AS same,
       count(*) FILTER (status = 'changed') AS changed,
       coalesce(sum(difference) FILTER (status = 'changed'), 0)::BIGINT AS births_difference
FROM compared
GROUP BY year, state_abbreviation
