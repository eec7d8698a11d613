SELECT year, state_abbreviation,
       coalesce(sum(boys.births), 0)::BIGINT AS male_births,
       coalesce(sum(girls.births), 0)::BIGINT AS female_births,
       CASE WHEN female_births > 0 THEN 100 * male_births / female_births END AS sex_ratio,
       count(boys.births + 0 * girls.births) AS paired_levels,
       count(*) - paired_levels AS unpaired_levels,
       avg(boys.average_birth_weight - girls.average_birth_weight) AS weight_gap
FROM (SELECT * FROM birth_facts WHERE gender = 'M') AS boys
FULL JOIN (SELECT * FROM birth_facts WHERE gender = 'F') AS girls
    USING (year, state_abbreviation, education_level_code)
GROUP BY year, state_abbreviation
