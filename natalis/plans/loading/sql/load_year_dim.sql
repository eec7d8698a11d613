SELECT year, leap, false AS is_new FROM year_data
UNION
SELECT year, year % 400 = 0 OR (year % 4 = 0 AND year % 100 <> 0), true
FROM birth_feed ANTI JOIN year_data USING (year)
WHERE year IS NOT NULL
