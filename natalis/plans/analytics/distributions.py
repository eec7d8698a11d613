"""More robust statistics than the report's unweighted means, minimums and maximums."""

from pyspark.sql import DataFrame

from natalis.functions.metrics import births_weighted_mean, to_tenths
from natalis.operators.grouping import aggregate
from natalis.operators.joins import skew_join
from natalis.operators.quantiles import quartiles
from natalis.schema import COLUMN_TYPES, FACT_KEY, STATE_YEAR
from natalis.sources.scratch import materialize

PEER_GROUP_KEY = ("year", "gender")
_AVERAGES = {"age": "mother_average_age", "weight": "average_birth_weight"}


def weighted_metrics(facts: DataFrame) -> DataFrame:
    """Compute unweighted and births-weighted means of age and weight per year and state.

    The weighted means include only facts with a positive birth count.
    """
    mean_exprs = []
    for name, measure in _AVERAGES.items():
        mean_exprs.append(
            f"sum({to_tenths(measure)}) / (10 * count(*)) AS plain_{name}"
        )
        mean_exprs.append(
            f"{births_weighted_mean(measure, 'counted')} AS weighted_{name}"
        )
    facts = facts.selectExpr("*", "IF(births > 0, births, NULL) AS counted")
    return aggregate(
        facts, STATE_YEAR, "coalesce(sum(counted), 0) AS counted_births", *mean_exprs
    )


def weighted_quartiles(facts: DataFrame) -> DataFrame:
    """Compute exact births-weighted quartiles of age and weight per year and gender."""
    stack_args = ", ".join(
        f"'{name}', CAST({col} AS DECIMAL(5,1))" for name, col in _AVERAGES.items()
    )
    unpivoted = facts.filter("births > 0").selectExpr(
        *PEER_GROUP_KEY, "births", f"stack(2, {stack_args}) AS (of, x)"
    )
    pivot_exprs = (
        f"CAST(max(IF(of = '{name}', {quartile}, NULL)) AS {COLUMN_TYPES[measure]})"
        f" AS {name}_{quartile}"
        for name, measure in _AVERAGES.items()
        for quartile in ("q1", "median", "q3")
    )
    by_measure = quartiles(unpivoted, [*PEER_GROUP_KEY, "of"], "x", weight="births")
    return aggregate(by_measure, PEER_GROUP_KEY, "max(total) AS births", *pivot_exprs)


def weight_outliers(facts: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return facts whose weight is more than ``iqr_multiplier`` IQRs below Q1 or above Q3."""
    bounds = materialize(
        quartiles(facts, PEER_GROUP_KEY, "average_birth_weight").select(
            *PEER_GROUP_KEY, "q1", "q3"
        )
    )
    side_expr = f"""CASE WHEN average_birth_weight < q1 - {iqr_multiplier:d} * (q3 - q1) THEN 'low'
                    WHEN average_birth_weight > q3 + {iqr_multiplier:d} * (q3 - q1) THEN 'high' END"""
    return (
        skew_join(
            facts,
            bounds,
            PEER_GROUP_KEY,
            spread_by="state_abbreviation, education_level_code",
        )
        .selectExpr(
            *FACT_KEY,
            "births",
            "average_birth_weight",
            "q1",
            "q3",
            f"{side_expr} AS side",
        )
        .filter("side IS NOT NULL")
    )
