"""Statistical models of the facts: adjusted means, regression, imputation and clustering."""
