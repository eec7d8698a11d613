WITH yearly AS (
    SELECT state_abbreviation, year - (SELECT max(year) FROM birth_facts) AS x, sum(births) AS y
    FROM birth_facts
    GROUP BY state_abbreviation, year),
lines AS (
    SELECT state_abbreviation, count(*) AS years_used,
           regr_intercept(y, x) AS level, regr_slope(y, x) AS slope, unnest([1, 2, 3]) AS ahead
    FROM yearly
    GROUP BY state_abbreviation
    HAVING count(*) >= 3)
SELECT state_abbreviation, (SELECT max(year) FROM birth_facts) + ahead AS year, years_used,
       greatest(level + slope * ahead, 0) AS forecast_births,
       forecast_births > 200000 AS would_be_listed
FROM lines
