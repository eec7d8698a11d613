SELECT section, row_number() OVER (PARTITION BY section ORDER BY position) AS position, category,
       true AS leap, * EXCLUDE (year, position, section, category)
FROM {{report_rows}}
WHERE year = 2020 AND section <> 'total'
