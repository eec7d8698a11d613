({{has_fact_key}}
 AND births IS NOT NULL AND mother_average_age IS NOT NULL AND average_birth_weight IS NOT NULL)
