WITH well_formed AS (SELECT * FROM birth_feed WHERE {{is_complete}} AND gender IN ('M', 'F')),
states AS (
    SELECT state_abbreviation, state FROM state_dim
    UNION ALL
    SELECT arg_min(state_abbreviation, ordinal), state
    FROM (SELECT state_abbreviation, arg_min(state, ordinal) AS state, min(ordinal) AS ordinal
          FROM well_formed ANTI JOIN state_dim USING (state_abbreviation)
          WHERE state IS NOT NULL GROUP BY state_abbreviation)
    ANTI JOIN state_dim USING (state)
    GROUP BY state),
with_state AS (
    SELECT fed.* FROM well_formed AS fed JOIN states USING (state_abbreviation)
    WHERE fed.state IS NULL OR fed.state = states.state),
levels AS (
    SELECT education_level_code, mother_education_level AS label FROM education_level
    UNION ALL
    SELECT arg_min(education_level_code, ordinal), label
    FROM (SELECT education_level_code, arg_min(mother_education_level, ordinal) AS label,
                 min(ordinal) AS ordinal
          FROM with_state ANTI JOIN education_level USING (education_level_code)
          WHERE mother_education_level IS NOT NULL GROUP BY education_level_code)
    WHERE label NOT IN (SELECT mother_education_level FROM education_level)
    GROUP BY label),
with_level AS (
    SELECT fed.* FROM with_state AS fed JOIN levels USING (education_level_code)
    WHERE mother_education_level IS NULL OR mother_education_level = label),
loaded AS (
    SELECT min(ordinal) AS ordinal FROM with_level ANTI JOIN birth_facts USING ({{fact_key}})
    GROUP BY {{fact_key}})
SELECT ordinal,
       CASE WHEN NOT {{is_complete}} THEN 'null_value'
            WHEN gender NOT IN ('M', 'F') THEN 'gender'
            WHEN ordinal NOT IN (SELECT ordinal FROM with_state) THEN 'state'
            WHEN ordinal NOT IN (SELECT ordinal FROM with_level) THEN 'education'
            WHEN ordinal NOT IN (SELECT ordinal FROM loaded) THEN 'duplicate_key'
            ELSE 'loaded' END AS outcome
FROM birth_feed
