WITH header (position, line) AS (VALUES
    (1, repeat('-', 164) || ' '),
    (2, repeat('-', 69) || 'CONSOLIDATED BIRTH REPORT' || repeat('-', 70)),
    (3, repeat('-', 164) || ' '),
    (4, 'Year Category' || repeat(' ', 73)
        || 'Total      Avg Age    Min Age    Max Age    Avg Weight Min Weight Max Weight'),
    (5, repeat('-', 164) || ' ')),
parts AS (
    SELECT 1 AS part, NULL::BIGINT AS year, position, line FROM header
    UNION ALL SELECT 2, year, position, line FROM {{printed_rows}}
    UNION ALL SELECT 2, year, NULL, repeat('-', 164) || ' ' FROM year_data
    UNION ALL SELECT 3, NULL, NULL, repeat('-', 164) || ' ')
SELECT row_number() OVER (ORDER BY part, year, position NULLS LAST) AS line_no, line
FROM parts
WHERE EXISTS (SELECT 1 FROM year_data)
