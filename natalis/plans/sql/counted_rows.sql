-- The first well-formed feed row of each fact key that isn't stored.
(SELECT * FROM birth_feed ANTI JOIN birth_facts USING ({{fact_key}})
 WHERE {{is_complete}} AND gender IN ('M', 'F')
 QUALIFY ordinal = min(ordinal) OVER (PARTITION BY {{fact_key}}))
