SELECT * FROM {{report_rows}}
WHERE year < (SELECT min(year) FROM year_data) + 41
