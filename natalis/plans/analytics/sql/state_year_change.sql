WITH sums AS (
    SELECT state_abbreviation, year, leap, sum(births)::BIGINT AS births
    FROM birth_facts JOIN year_data USING (year)
    GROUP BY ALL)
SELECT sums.state_abbreviation, sums.year, sums.births,
       sums.births / CASE WHEN sums.leap THEN 366 ELSE 365 END AS births_per_day,
       previous.births AS previous_births,
       CASE WHEN previous.births > 0 THEN (sums.births - previous.births) / previous.births
       END AS growth,
       rank() OVER (PARTITION BY sums.year ORDER BY sums.births DESC) AS year_rank
FROM sums
LEFT JOIN sums AS previous
    ON previous.state_abbreviation = sums.state_abbreviation AND previous.year = sums.year - 1
