SELECT year, section, min(position) AS first_position, max(position) AS last_position,
       first(category ORDER BY position) AS first_category,
       last(category ORDER BY position) AS last_category
FROM {{report_rows}}
GROUP BY year, section
