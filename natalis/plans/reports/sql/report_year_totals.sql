SELECT year, {{seven_metrics}}
FROM year_data LEFT JOIN {{linked_facts}} USING (year)
GROUP BY year
