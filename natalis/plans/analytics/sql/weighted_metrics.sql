SELECT year, state_abbreviation,
       coalesce(sum(births) FILTER (births > 0), 0)::BIGINT AS counted_births,
       avg(mother_average_age) AS plain_age,
       sum(mother_average_age::DOUBLE * births) FILTER (births > 0)
           / counted_births AS weighted_age,
       avg(average_birth_weight) AS plain_weight,
       sum(average_birth_weight::DOUBLE * births) FILTER (births > 0)
           / counted_births AS weighted_weight
FROM birth_facts
GROUP BY year, state_abbreviation
