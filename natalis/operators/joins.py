"""Size-aware joins that broadcast small inputs and fall back to other strategies for large ones.

Spark broadcasts a side within ``spark.sql.autoBroadcastJoinThreshold``. Its size statistics are
accurate only for tables, so a small side derived from a large one should be materialized first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from natalis.operators.grouping import aggregate
from natalis.sources.scratch import materialize

# Hot keys are detected by sampling, which affects partitioning but never the join result. Any key
# outside the top 1,000 has less than 0.1% of the rows.
SAMPLE_SHARE = 0.01
MAX_HOT_KEYS = 1_000
ROWS_PER_SLICE = 10_000
MAX_SLICES = 10_000


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    execution = df._jdf.queryExecution()
    threshold = (
        execution.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )
    return int(str(execution.optimizedPlan().stats().sizeInBytes())) <= threshold


def skew_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup ``table`` with one row per key.

    If neither side can be broadcast, hot keys are salted with a hash of the ``spread_by`` columns
    and the lookup row is replicated for each salt value. Adaptive query execution alone is not
    enough: it does not split a hot key when an aggregation reuses the join's partitioning.

    Detecting hot keys takes an extra scan of ``df``, unless ``sizes`` provides precomputed row
    counts per key in a ``size`` column.
    """
    if is_small(table) or is_small(df):
        return df.join(table, list(keys), how)
    hot_keys_df = _hot_keys_from_sizes(
        _sampled_sizes(df, keys) if sizes is None else sizes, keys
    )
    if hot_keys_df is None:
        return df.join(table, list(keys), how)

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        join_condition = expr(" AND ".join(f"{key} <=> _hot_key.{key}" for key in keys))
        joined = side.join(broadcast(hot_keys_df), join_condition, "left")
        return joined.selectExpr("*", f"{salt_expr} AS _slice_no").drop(
            *hot_keys_df.columns
        )

    salted = add_salt(df, f"pmod(xxhash64({spread_by}), coalesce(_hot_slices, 1))")
    replicated = add_salt(table, "explode(sequence(0, coalesce(_hot_slices, 1) - 1))")
    return salted.join(replicated, [*keys, "_slice_no"], how).drop("_slice_no")


def hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys, capped to a broadcastable number, or ``None`` if there are none."""
    hot_keys_df = _hot_keys_from_sizes(_sampled_sizes(df, keys), keys)
    return None if hot_keys_df is None else hot_keys_df.select("_hot_key.*")


def _sampled_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    sample = df.select(*keys).sample(SAMPLE_SHARE, seed=0)
    return aggregate(sample, keys, f"count(*) / {SAMPLE_SHARE}D AS size")


def _hot_keys_from_sizes(sizes: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return hot keys (nulls included) with salt bucket counts, or ``None`` if there are none."""
    hot_keys_df = (
        sizes.filter(f"size > {ROWS_PER_SLICE}")
        .orderBy(desc("size"))
        .limit(MAX_HOT_KEYS)
    )
    num_buckets = f"least(ceil(size / {ROWS_PER_SLICE}), {MAX_SLICES})"
    hot_keys_df = hot_keys_df.selectExpr(
        f"struct({', '.join(keys)}) AS _hot_key", f"{num_buckets} AS _hot_slices"
    )
    arrow_table = hot_keys_df.toArrow()
    return (
        sizes.sparkSession.createDataFrame(arrow_table)
        if arrow_table.num_rows
        else None
    )


def drop_orphans(
    df: DataFrame, parent: DataFrame, key: str, lazy: bool = False
) -> DataFrame:
    """Keep the rows whose foreign ``key`` exists in ``parent``. Orphans are assumed to be rare.

    For a large parent, only the distinct keys are shuffled to find the orphans (usually none), and
    ``df`` is then filtered without a shuffle. This eagerly scans all keys, so set ``lazy`` to use a
    plain semi join if the plan will be filtered later.
    """
    parent_keys = parent.select(key)
    if lazy or is_small(parent_keys):
        return df.join(parent_keys, key, "left_semi")
    df = df.filter(f"{key} IS NOT NULL")
    orphan_keys = materialize(
        df.select(key).distinct().join(parent_keys, key, "left_anti")
    )
    return df if orphan_keys.isEmpty() else df.join(orphan_keys, key, "left_anti")


def prefilter_history(
    history: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``history`` rows whose keys appear in ``incoming``.

    A small increment is broadcast so that a large history is scanned but never shuffled.
    """
    incoming_keys = incoming.select(*keys)
    if is_small(history) or not is_small(incoming_keys):
        return history
    return history.join(incoming_keys, list(keys), "left_semi")
