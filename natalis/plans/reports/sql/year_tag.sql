SELECT year, max(category) FILTER (tag <> '----') AS tagged_category
FROM {{report_rows}} JOIN {{printed_rows}} USING (year, position)
GROUP BY year
