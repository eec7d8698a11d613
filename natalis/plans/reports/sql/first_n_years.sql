SELECT year, year_data.leap, count(births) AS fact_count
FROM year_data LEFT JOIN {{linked_facts}} USING (year)
WHERE year < (SELECT min(year) FROM year_data) + 41
GROUP BY year, year_data.leap
