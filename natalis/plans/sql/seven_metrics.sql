-- The means are rounded in integers, because DuckDB averages decimals as doubles.
sum(births)::BIGINT AS births,
(sign(sum(mother_average_age))
    * ((abs(sum(mother_average_age) * 10)::HUGEINT + 5 * count(*)) // (10 * count(*)))
)::INT AS avg_mother_average_age,
round(min(mother_average_age)::DECIMAL(9,1))::INT AS min_mother_average_age,
round(max(mother_average_age)::DECIMAL(9,1))::INT AS max_mother_average_age,
(sign(sum(average_birth_weight))
    * ((abs(sum(average_birth_weight) * 10)::HUGEINT + 5 * count(*)) // (10 * count(*)))::INT
    * 0.001
)::DECIMAL(4,3) AS avg_average_birth_weight,
(round(min(average_birth_weight))::INT * 0.001)::DECIMAL(4,3) AS min_average_birth_weight,
(round(max(average_birth_weight))::INT * 0.001)::DECIMAL(4,3) AS max_average_birth_weight
