"""Running sums and row numbers for groups that are too large for one task.

A window function sends each group to a single task. These helpers split a group into ordered
blocks, run the window per block, and offset each block by the total of the preceding blocks. Only
those totals, one row per block, are shuffled to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from natalis.operators.grouping import aggregate
from natalis.sources.scratch import materialize


def over(partition_by: Sequence[str], order_by: str, frame: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"OVER ({partition_clause} ORDER BY {order_by} {frame})"


def assign_range_blocks(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` and add the partition ID as ``block``.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", spark_partition_id())
    )


def running_sum(
    df: DataFrame,
    value_expr: str,
    output_col: str,
    group_cols: Sequence[str],
    order_by: str,
    blocks: Sequence[str] = ("block",),
) -> DataFrame:
    """Add ``output_col``, the running sum of ``value_expr`` per group, including the current row.

    Rows are ordered by the ``blocks`` columns ascending, then by ``order_by``. The group columns,
    the block columns and the value must not be null.
    """
    block_keys = [*group_cols, *blocks]
    block_sums = aggregate(df, block_keys, f"sum({value_expr}) AS block_sum")
    offsets = block_sums.selectExpr(
        *block_keys,
        f"sum(block_sum) {over(group_cols, ', '.join(blocks))} - block_sum AS carried",
    )
    local_sum = (
        f"sum({value_expr}) {over(block_keys, order_by, 'ROWS UNBOUNDED PRECEDING')}"
    )
    summed = df.join(offsets, block_keys).withColumn(
        output_col, expr(f"carried + {local_sum}")
    )
    return summed.drop("carried")


def with_neighbour(
    df: DataFrame,
    struct_expr: str,
    output_col: str,
    order_by: str,
    following: bool = False,
) -> DataFrame:
    """Add ``output_col``, the lag of ``struct_expr`` across blocks, or its lead if ``following``.

    Blocks must come from ``assign_range_blocks`` with the same ``order_by``. The first row overall
    gets null, or the last row if ``following`` is set.
    """
    window_fn, agg_fn = ("lead", "min_by") if following else ("lag", "max_by")
    boundaries = aggregate(
        df, ["block"], f"{agg_fn}({struct_expr}, struct({order_by})) AS edge"
    )
    adjacent = boundaries.selectExpr(
        "block", f"{window_fn}(edge) {over([], 'block')} AS carried"
    )
    neighbour = (
        f"coalesce({window_fn}({struct_expr}) {over(['block'], order_by)}, carried)"
    )
    return (
        df.join(adjacent, "block")
        .withColumn(output_col, expr(neighbour))
        .drop("carried")
    )
