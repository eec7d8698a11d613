-- The feed rows whose fact key is stored or came earlier.
(SELECT ordinal, {{fact_key}},
        CASE WHEN stored.births IS NULL THEN 'repeated' ELSE 'stored' END AS rule,
        min(ordinal) OVER (PARTITION BY {{fact_key}}) AS first_ordinal
 FROM birth_feed LEFT JOIN birth_facts AS stored USING ({{fact_key}})
 WHERE {{has_fact_key}}
 QUALIFY rule = 'stored' OR ordinal > first_ordinal)
