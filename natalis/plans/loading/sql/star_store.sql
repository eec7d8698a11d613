SELECT 'birth_facts' AS table_name, year, count(*) AS row_count, sum(births)::BIGINT AS births,
       sum(mother_average_age)::DECIMAL(20,1) AS age_sum,
       sum(average_birth_weight)::DECIMAL(20,1) AS weight_sum
FROM birth_facts GROUP BY year
UNION ALL SELECT 'state_dim', NULL, count(*), NULL, NULL, NULL FROM state_dim
UNION ALL SELECT 'year_data', NULL, count(*), NULL, NULL, NULL FROM year_data
UNION ALL SELECT 'education_level', NULL, count(*), NULL, NULL, NULL FROM education_level
