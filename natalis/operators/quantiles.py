"""Exact weighted quartiles of low-cardinality values, such as low-precision decimals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from natalis.operators.grouping import aggregate
from natalis.operators.ordering import over

_QUARTILES = {"q1": 1, "median": 2, "q3": 3}


def quartiles(
    df: DataFrame, group_cols: Sequence[str], value_expr: str, weight: str = "1"
) -> DataFrame:
    """Return each group's ``total`` weight, ``q1``, ``median`` and ``q3``. The quartiles are the
    smallest values whose cumulative weight reaches 25%, 50% and 75% of the total.

    The rows are first aggregated into a histogram, so the window processes one row per distinct
    value. Its size is therefore bounded by the value's data type, regardless of group size.
    """
    histogram = aggregate(
        df, [*group_cols, f"{value_expr} AS value"], f"sum({weight}) AS weight"
    )
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    cumulative = histogram.selectExpr(
        "*",
        f"sum(weight) {over(group_cols, 'value', 'ROWS UNBOUNDED PRECEDING')} AS so_far",
        f"sum(weight) {over(group_cols, 'value', unbounded_frame)} AS total",
    )
    quartile_exprs = (
        f"min(IF(4 * so_far >= {quartile} * total, value, NULL)) AS {name}"
        for name, quartile in _QUARTILES.items()
    )
    return aggregate(cumulative, group_cols, "max(total) AS total", *quartile_exprs)
