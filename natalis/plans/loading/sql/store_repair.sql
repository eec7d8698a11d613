WITH single_rows AS (
    SELECT 'state_dim' AS table_name, row_id, [state_abbreviation] AS key, state AS label,
           CASE WHEN state_abbreviation IS NULL OR state IS NULL THEN 'null_value'
                WHEN length(state_abbreviation) > 2 OR length(state) > 50 THEN 'too_long' END AS fault
    FROM legacy_state_dim
    UNION ALL
    SELECT 'year_data', row_id, [year::VARCHAR], NULL, if(year IS NULL, 'null_value', NULL)
    FROM legacy_year_data
    UNION ALL
    SELECT 'education_level', row_id, [education_level_code::VARCHAR], mother_education_level,
           CASE WHEN education_level_code IS NULL OR mother_education_level IS NULL THEN 'null_value'
                WHEN length(mother_education_level) > 255 THEN 'too_long' END
    FROM legacy_education_level
    UNION ALL
    SELECT 'birth_facts', row_id,
           [state_abbreviation, year::VARCHAR, education_level_code::VARCHAR, gender], NULL,
           CASE WHEN NOT {{is_complete}} THEN 'null_value'
                WHEN gender NOT IN ('M', 'F') THEN 'gender'
                WHEN length(state_abbreviation) > 2 THEN 'too_long' END
    FROM legacy_birth_facts),
keyed AS (
    SELECT * REPLACE (coalesce(fault, if(
        row_id > min(row_id) OVER (PARTITION BY table_name, key, fault),
        'duplicate_key', NULL)) AS fault)
    FROM single_rows),
labelled AS (
    SELECT * REPLACE (coalesce(fault, if(
        label IS NOT NULL AND row_id > min(row_id) OVER (PARTITION BY table_name, label, fault),
        'duplicate_label', NULL)) AS fault)
    FROM keyed),
parents AS (SELECT table_name || ' ' || key[1] FROM labelled WHERE fault IS NULL),
wrong_flags AS (
    SELECT row_id FROM legacy_year_data
    WHERE leap IS DISTINCT FROM (year % 4 = 0 AND year % 100 <> 0 OR year % 400 = 0))
SELECT table_name, row_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN table_name = 'year_data' AND row_id IN (FROM wrong_flags) THEN 'corrected'
            WHEN table_name = 'birth_facts' AND NOT (
                'state_dim ' || key[1] IN (FROM parents) AND 'year_data ' || key[2] IN (FROM parents)
                AND 'education_level ' || key[3] IN (FROM parents)) THEN 'no_parent'
            ELSE 'kept' END AS outcome
FROM labelled
