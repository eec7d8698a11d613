"""Compute overlap between groups when many items belong to exactly the same groups.

A redelivered batch shares millions of keys with the original, all with the same group membership.
Items are therefore deduplicated by membership pattern before groups are compared.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from natalis.functions.digest import set_digest
from natalis.operators.grouping import aggregate, repartition_across_cores
from natalis.operators.joins import is_small, skew_join
from natalis.operators.task_size import small_tasks
from natalis.sources.scratch import materialize

# The self-join for a pattern with more groups than this is split across several tasks.
GROUPS_PER_TILE = 256


def membership_patterns(
    df: DataFrame, item: Sequence[str], membership_cols: Sequence[str], having: str
) -> DataFrame:
    """Return one representative ``item`` per distinct set of ``membership_cols`` values.

    The rows of ``df`` must be distinct. Only items that meet the aggregate condition ``having`` are
    included. ``items`` is the number of items with the pattern, and ``size`` the rows per item.
    """
    digests = aggregate(
        df,
        item,
        f"{set_digest(membership_cols)} AS digest",
        "count(*) AS size",
        f"{having} AS kept",
    )
    patterns = aggregate(
        digests.filter("kept"),
        ["digest", "size"],
        f"min(struct({', '.join(item)})) AS sample",
        "count(*) AS items",
    )
    with small_tasks(df):
        return materialize(patterns.select("sample.*", "size", "items"))


def count_shared_items(df: DataFrame, item: Sequence[str], group_col: str) -> DataFrame:
    """Count the items shared by each pair of overlapping groups.

    Returns the higher group in ``group_col``, the lower in ``earlier`` and the count in ``shared``.
    Pairs are generated per pattern rather than per item, and every pair contributes to the result.
    """
    df = df.select(*item, group_col)
    patterns = membership_patterns(
        df.distinct(), item, [group_col], having="count(*) > 1"
    )
    with small_tasks(df):
        candidates = df if is_small(patterns) else df.distinct()
        members = materialize(
            skew_join(candidates, patterns, item, spread_by=group_col).distinct()
        )
    members = members.selectExpr(
        *item,
        group_col,
        "items",
        f"CAST(ceil(size / {GROUPS_PER_TILE}) AS INT) AS tiles",
    )
    salted = members.selectExpr(
        *item, f"pmod(hash({group_col}), tiles) AS tile", group_col, "items"
    )
    replicated = members.selectExpr(
        *item, "explode(sequence(0, tiles - 1)) AS tile", f"{group_col} AS earlier"
    )
    join_keys = [*item, "tile"]
    pairs = repartition_across_cores(salted, *join_keys).join(
        repartition_across_cores(replicated, *join_keys).hint("merge"), join_keys
    )
    return aggregate(
        pairs.filter(f"earlier < {group_col}"),
        [group_col, "earlier"],
        "sum(items) AS shared",
    )
