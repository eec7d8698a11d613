"""Determine which atomic batches succeed when they are applied in order.

A claim is a row ``(resource, batch_id, value)``. The first successful batch to claim a resource
commits its value. A batch fails if any of its claims conflicts with a value committed by an earlier
batch. A claim with a null value is a dependency: it writes nothing, but fails unless the resource
is already committed. A failed batch commits nothing, which can in turn let a later batch succeed.

Processing batches sequentially would take one Spark job per batch. Instead, each iteration drops
resources without conflicts, deduplicates resources by claim pattern, and resolves all batches that
do not depend on an unresolved one. Conflict chains cannot be resolved in parallel, so each
iteration also resolves the earliest conflicts on the driver, up to a fixed number of claims.
"""

from collections.abc import Iterable
from itertools import accumulate, groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from natalis.operators.grouping import aggregate, first_per_key, union_all
from natalis.operators.joins import skew_join
from natalis.operators.overlap import membership_patterns
from natalis.sources.scratch import materialize

MAX_CLAIMS_IN_MEMORY = 100_000


def failing_batches(
    claims: DataFrame, max_in_memory: int = MAX_CLAIMS_IN_MEMORY
) -> DataFrame:
    """Return the ``batch_id`` of each batch that fails.

    The claims must be distinct, and a batch must not claim two non-null values for one resource.
    """
    spark, failed_dfs = claims.sparkSession, []
    while True:
        claims = _conflicting_claims(claims)
        collected_claims = claims.take(max_in_memory + 1)
        if len(collected_claims) <= max_in_memory:
            return union_all(
                [*failed_dfs, _find_failures_sequentially(spark, collected_claims)]
            )
        cutoff_id = _find_cutoff_batch(claims, max_in_memory)
        early_failures = _find_failures_sequentially(
            spark, claims.filter(f"batch_id < {cutoff_id}").take(max_in_memory)
        )
        later_failures, claims = _resolve_unblocked_batches(
            exclude_batches(claims, early_failures), cutoff_id
        )
        failed_dfs += [early_failures, later_failures]


def filter_to_batches(df: DataFrame, batches: DataFrame) -> DataFrame:
    """Filter ``df`` to the given distinct batches, adding any extra columns from ``batches``."""
    return skew_join(df, batches, ["batch_id"], spread_by=", ".join(df.columns))


def exclude_batches(
    df: DataFrame, batches: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Drop the rows of the given batches. See ``skew_join`` for ``sizes``."""
    salt_columns = ", ".join(df.columns)
    return skew_join(
        df, batches, ["batch_id"], "left_anti", spread_by=salt_columns, sizes=sizes
    )


def _join_on_resource(
    claims: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    return skew_join(claims, lookup_df, ["resource"], how, spread_by="batch_id")


def _conflicting_claims(claims: DataFrame) -> DataFrame:
    """Return the claims that can fail a batch, keeping one resource per claim pattern."""
    has_conflict = "count(value) < count(*) OR min(value) <> max(value)"
    patterns = membership_patterns(
        claims, ["resource"], ["batch_id", "value"], having=has_conflict
    )
    return materialize(_join_on_resource(claims, patterns, "left_semi"))


def _find_cutoff_batch(claims: DataFrame, max_claims: int) -> int:
    """Return the first ``batch_id`` at which the cumulative claim count exceeds ``max_claims``."""
    sizes = (
        aggregate(claims, ["batch_id"], "count(*) AS size")
        .orderBy("batch_id")
        .take(max_claims + 1)
    )
    totals = accumulate(batch.size for batch in sizes)
    return next(
        batch.batch_id for batch, total in zip(sizes, totals) if total > max_claims
    )


def _find_failures_sequentially(
    spark: SparkSession, claims: Iterable[Row]
) -> DataFrame:
    committed, failed_ids = {}, []
    get_batch_id = attrgetter("batch_id")
    for batch_id, rows in groupby(sorted(claims, key=get_batch_id), get_batch_id):
        batch_claims = [(row.resource, row.value) for row in rows]
        if all(
            (
                resource in committed
                if value is None
                else committed.get(resource, value) == value
            )
            for resource, value in batch_claims
        ):
            committed.update(
                (resource, value)
                for resource, value in batch_claims
                if value is not None
            )
        else:
            failed_ids.append(batch_id)
    return spark.createDataFrame(
        pa.table({"batch_id": pa.array(failed_ids, pa.int64())})
    )


def _earliest_claimed_values(claims: DataFrame) -> DataFrame:
    """Return the earliest non-null value for each resource and the batch that claims it."""
    earliest = first_per_key(
        claims.filter("value IS NOT NULL"), ["resource"], "batch_id", ["value"]
    )
    return materialize(earliest.toDF("resource", "first_batch", "first_value"))


def _resolve_unblocked_batches(
    claims: DataFrame, cutoff_id: int
) -> tuple[DataFrame, DataFrame]:
    """Return the batches now known to fail and the claims that remain unresolved.

    Batches before ``cutoff_id`` are known to succeed. The earliest batch is always resolved, so
    every iteration makes progress.
    """
    with_earliest = _join_on_resource(claims, _earliest_claimed_values(claims))
    first_conflicts = aggregate(
        with_earliest.filter("value <> first_value"),
        ["resource"],
        "min(batch_id) AS rival_batch",
    )
    blocked_claims = _join_on_resource(
        with_earliest, materialize(first_conflicts)
    ).filter(f"batch_id >= {cutoff_id} AND (value IS NULL OR batch_id >= rival_batch)")
    missing_dependency = (
        "value IS NULL AND (first_batch IS NULL OR first_batch >= batch_id)"
    )
    blocked_batches = materialize(
        aggregate(
            blocked_claims, ["batch_id"], f"bool_or({missing_dependency}) AS hopeless"
        )
    )

    committed = _earliest_claimed_values(exclude_batches(claims, blocked_batches))
    pending = _join_on_resource(
        filter_to_batches(claims, blocked_batches), committed
    ).selectExpr("*", "(first_batch < batch_id) IS TRUE AS settled")
    failed_claims = pending.filter("hopeless OR (settled AND value <> first_value)")
    failed_batches = materialize(failed_claims.select("batch_id").distinct())
    unresolved_claims = pending.filter("NOT settled").select(
        "resource", "batch_id", "value"
    )
    return failed_batches, materialize(
        exclude_batches(unresolved_claims, failed_batches)
    )
