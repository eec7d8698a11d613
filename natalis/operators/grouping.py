"""Helpers for aggregating, unioning, repartitioning and deduplicating DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``, both given as SQL expressions."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_across_cores(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a small DataFrame to the default parallelism ahead of an expensive step.

    Spark sizes tasks by input bytes and would otherwise run the step in very few tasks.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return the minimum ``order_col`` per key with that row's ``columns``.

    Tied rows must be duplicates. Uses an aggregation instead of a window so that hot keys are
    partially aggregated before the shuffle.
    """
    min_by_exprs = (f"min_by({column}, {order_col}) AS {column}" for column in columns)
    return aggregate(df, keys, f"min({order_col}) AS {order_col}", *min_by_exprs)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Tied rows must be duplicates."""
    latest = aggregate(
        df, keys, f"max_by(struct({', '.join(df.columns)}), {order_by}) AS last"
    )
    return latest.select("last.*")
