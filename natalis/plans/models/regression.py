"""Per-state least-squares fits. Spark sums the moments exactly, so each fit needs only one row."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations_with_replacement, product

import pandas as pd
from pyspark.sql import DataFrame

from natalis.functions.metrics import AGE_TENTHS, WEIGHT_TENTHS, exact_sum
from natalis.operators.grouping import aggregate
from natalis.schema import STATE_THRESHOLD, STATE_YEAR
from natalis.sources.scratch import materialize

MIN_FACTS = 30
MIN_YEARS = 3

# The weight model's intercept is the weight of a girl born in this year to a mother of this age.
BASE_AGE = 28
BASE_YEAR = 2000


def weight_regression(facts: DataFrame) -> DataFrame:
    """Fit a linear regression of birth weight on mother's age, gender and year for each state.

    Facts are weighted by births. A state with too few facts or with collinear predictors gets null
    coefficients. Collinearity is detected with exact arithmetic rather than a tolerance.
    """
    result_columns = ["intercept", "age_effect", "male_effect", "year_effect", "rmse"]

    # These functions are nested so they are pickled by value and executors don't need this package.
    def solve_normal_equations(moments: list) -> list[float | None]:
        """Apply Gauss-Jordan elimination to the 5 x 5 moment matrix. The last diagonal entry
        becomes the residual sum of squares."""
        matrix = [
            [Fraction(value) for value in moments[i : i + 5]] for i in range(0, 25, 5)
        ]
        births = matrix[0][0]
        for pivot in range(4):
            if matrix[pivot][pivot] == 0:
                return [None] * 5
            pivot_row = [value / matrix[pivot][pivot] for value in matrix[pivot]]
            matrix = [
                [value - row[pivot] * p for value, p in zip(row, pivot_row)]
                for row in matrix
            ]
            matrix[pivot] = pivot_row
        intercept, age, male, year, rss = (float(row[4]) for row in matrix)
        # Weights and ages were summed in tenths; the scaling cancels out in the age coefficient.
        return [intercept / 10, age, male / 10, year / 10, (rss / births) ** 0.5 / 10]

    def fit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            fits = pd.DataFrame(
                map(solve_normal_equations, pdf.pop("moments")),
                pdf.index,
                result_columns,
                float,
            )
            yield pdf.join(fits[pdf["fact_count"] >= MIN_FACTS])

    result_ddl = ", ".join(f"{name} double" for name in result_columns)
    moments = _compute_moments(facts.where("births > 0"))
    return moments.mapInPandas(
        fit_partition, f"state_abbreviation string, fact_count bigint, {result_ddl}"
    )


def _compute_moments(facts: DataFrame) -> DataFrame:
    """Sum the births-weighted cross products of (1, age, male, year, weight) per state, row-major.

    Facts are pre-aggregated by state, gender and year, so gender and year are multiplied in once
    per group. This requires six high-precision sums per fact instead of fifteen.
    """
    terms = {
        "age": f"({AGE_TENTHS} - {10 * BASE_AGE})",
        "one": "1L",
        "weight": WEIGHT_TENTHS,
    }
    births = "CAST(births AS DECIMAL(10,0))"
    partial_sums = aggregate(
        facts,
        [
            "state_abbreviation",
            "IF(gender = 'M', 1, 0) AS male",
            f"year - {BASE_YEAR} AS elapsed",
        ],
        "count(*) AS fact_count",
        *(
            f"{exact_sum(f'{terms[a]} * {terms[b]} * {births}')} AS {a}_{b}"
            for a, b in combinations_with_replacement(sorted(terms), 2)
        ),
    )
    variables = (
        ("one", "1"),
        ("age", "1"),
        ("one", "male"),
        ("one", "elapsed"),
        ("weight", "1"),
    )
    moments = ", ".join(
        f"sum({min(a, b)}_{max(a, b)} * {a_factor} * {b_factor})"
        for (a, a_factor), (b, b_factor) in product(variables, repeat=2)
    )
    total_exprs = ("sum(fact_count) AS fact_count", f"array({moments}) AS moments")
    return aggregate(partial_sums, ["state_abbreviation"], *total_exprs)


def births_forecast(
    facts: DataFrame, horizon: int, threshold: int = STATE_THRESHOLD
) -> DataFrame:
    """Extrapolate each state's linear trend in yearly births beyond the latest year in the facts.

    The coefficients are kept as exact fractions, so a forecast equal to the threshold is not listed.
    """
    yearly = materialize(
        aggregate(facts, STATE_YEAR, "CAST(sum(births) AS DECIMAL(19,0)) AS y")
    )
    last_year = yearly.selectExpr("max(year)").scalar()
    points = yearly.withColumn("last_year", last_year).selectExpr(
        "*", "year - last_year AS x"
    )
    terms = {"x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    sums = aggregate(
        points,
        ["state_abbreviation", "last_year"],
        "count(*) AS n",
        *(f"{exact_sum(term)} AS {name}" for name, term in terms.items()),
    )
    trends = sums.where(f"n >= {MIN_YEARS}").selectExpr(
        "*",
        "y * xx - x * xy AS level",
        "n * xy - x * y AS slope",
        "n * xx - x * x AS scale",
        f"explode(sequence(1, {horizon:d}, 1)) AS ahead",
    )
    return trends.selectExpr(
        "state_abbreviation",
        "last_year + ahead AS year",
        "n AS years_used",
        "greatest(CAST(level + slope * ahead AS DOUBLE) / scale, 0D) AS forecast_births",
        f"level + slope * ahead > {threshold:d} * scale AS would_be_listed",
    )
