WITH records AS {{csv_records}},
declared (place, column_name, kind, size) AS (VALUES
    (1, 'state', 'text', 50), (2, 'state_abbreviation', 'text', 2), (3, 'year', 'integer', NULL),
    (4, 'gender', 'text', 1), (5, 'mother_education_level', 'text', 255),
    (6, 'education_level_code', 'integer', NULL), (7, 'births', 'integer', NULL),
    (8, 'mother_average_age', 'decimal', 100), (9, 'average_birth_weight', 'decimal', 10000)),
fields AS (
    SELECT file_id, line_no, unnest(fields) AS value, generate_subscripts(fields, 1) AS place
    FROM records),
checked AS (
    SELECT file_id, line_no, column_name,
           CASE kind
           WHEN 'text' THEN CASE WHEN length(rtrim(value, ' ')) > size THEN 'too_long' END
           WHEN 'integer' THEN CASE
               WHEN NOT regexp_full_match(value, ' *[+-]?\d+ *') THEN 'not_a_number'
               WHEN try_cast(value AS INT) IS NULL THEN 'out_of_range' END
           ELSE CASE
               WHEN NOT regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                   THEN 'not_a_number'
               WHEN coalesce(abs(try_cast(value AS DECIMAL(18,1))) >= size, true)
                   THEN 'out_of_range' END
           END AS rule,
           value
    FROM fields JOIN declared USING (place)
    WHERE value IS NOT NULL)
SELECT * FROM checked WHERE rule IS NOT NULL
UNION ALL
SELECT file_id, line_no, 'line', 'malformed', line FROM records WHERE fields IS NULL
