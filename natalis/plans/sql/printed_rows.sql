-- Every row of the consolidated report with its tag and its printed line.
(SELECT year, position, section,
        CASE WHEN section = 'state' AND position = 1 THEN year::VARCHAR ELSE '----' END AS tag,
        CASE section WHEN 'total' THEN repeat('-', 85)
             ELSE tag || ' ' || category || repeat(' ', 80 - length(category)) END
        || {{printed_metrics}} AS line
 FROM {{report_rows}})
