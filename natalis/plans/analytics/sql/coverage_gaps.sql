WITH gaps AS (
    SELECT state_abbreviation, education_level_code, gender, year + 1 AS first_missing,
           lead(year) OVER (PARTITION BY state_abbreviation, education_level_code, gender
                            ORDER BY year) - 1 AS last_missing
    FROM birth_facts
    QUALIFY last_missing >= first_missing)
SELECT gaps.*, last_missing - first_missing + 1 AS years_missing,
       count(DISTINCT fed.year) AS years_in_feed
FROM gaps
LEFT JOIN birth_feed AS fed
    ON fed.state_abbreviation = gaps.state_abbreviation AND fed.gender = gaps.gender
    AND fed.education_level_code = gaps.education_level_code
    AND fed.year BETWEEN first_missing AND last_missing
GROUP BY ALL
