"""Primary key and foreign key checks for the fact table."""

from pyspark.sql import DataFrame

from natalis.functions.rules import HAS_FACT_KEY, explode_violations
from natalis.operators.grouping import aggregate, union_all
from natalis.operators.joins import skew_join
from natalis.operators.task_size import small_tasks
from natalis.schema import FACT_JOIN_KEY, FACT_KEY
from natalis.sources.scratch import materialize
from natalis.star import FOREIGN_KEYS, StarSchema

# Uniquely identifies an incoming row; CSV line ordinals restart in each file.
ROW_ID = "batch_id, ordinal"

# True for a row of ``with_parent_flags`` whose foreign keys exist in all three dimensions.
HAS_PARENTS = "(" + " AND ".join(f"has_{key}" for key in FOREIGN_KEYS) + ")"


def duplicate_key_message(key_expr: str) -> str:
    return f"format_string('The fact key (%s) already exists', {key_expr})"


def find_duplicate_key_rows(
    df: DataFrame, facts: DataFrame, *extra_aggs: str
) -> DataFrame:
    """Return rows whose fact key is already ``stored`` or repeated, with its ``first_ordinal``.

    An aggregation finds those keys and computes any ``extra_aggs``, and is then joined back to the
    rows. A window would be simpler, but would send all rows of a hot key to a single task.
    """
    incoming = df.filter(HAS_FACT_KEY).select(*FACT_KEY, "batch_id", "ordinal")
    key_stats = aggregate(
        union_all([incoming, facts.select(*FACT_KEY)]),
        FACT_JOIN_KEY,
        "min(ordinal) AS first_ordinal",
        "count(*) > count(ordinal) AS stored",
        "count(*) AS size",
        *extra_aggs,
    )
    with small_tasks(df, facts):
        duplicates = materialize(
            key_stats.filter("size > 1 AND first_ordinal IS NOT NULL")
        )
    return skew_join(
        df, duplicates.drop("size"), FACT_JOIN_KEY, spread_by=ROW_ID, sizes=duplicates
    )


def duplicate_keys(feed: DataFrame, star: StarSchema) -> DataFrame:
    """Return rows whose fact key is stored (rule ``stored``) or appeared earlier (``repeated``)."""
    return (
        find_duplicate_key_rows(feed, star.facts_near(feed))
        .filter("stored OR ordinal > first_ordinal")
        .selectExpr(
            "ordinal",
            "batch_id",
            *FACT_KEY,
            "IF(stored, 'stored', 'repeated') AS rule",
            "first_ordinal",
        )
    )


def with_parent_flags(messages: DataFrame, star: StarSchema) -> DataFrame:
    """Add a ``has_<key>`` flag per foreign key, true if the value exists in its dimension.

    Redelivered messages are deduplicated, since a skew join can't spread identical rows over tasks.
    """
    return flag_parents(messages.distinct(), star, "message_id")


def flag_parents(df: DataFrame, star: StarSchema, row_id: str) -> DataFrame:
    """Add the same flags as ``with_parent_flags`` to rows identified by ``row_id``."""
    flagged = df
    for key, parent in star.parents.items():
        parent_keys = parent.selectExpr(key, f"true AS has_{key}")
        key_counts = aggregate(df, [key], "count(*) AS size")
        flagged = skew_join(
            flagged, parent_keys, [key], "left", spread_by=row_id, sizes=key_counts
        )
    return flagged.fillna(False, [f"has_{key}" for key in FOREIGN_KEYS])


def find_foreign_key_violations(messages: DataFrame, star: StarSchema) -> DataFrame:
    """Return one row per message and foreign key missing from its dimension, ignoring nulls."""
    cases = (
        (
            f"{key} IS NOT NULL AND NOT has_{key}",
            f"'{key}' AS column_name, CAST({key} AS STRING) AS value",
        )
        for key in FOREIGN_KEYS
    )
    flagged = with_parent_flags(messages.select("message_id", *FOREIGN_KEYS), star)
    return flagged.filter(f"NOT {HAS_PARENTS}").selectExpr(
        "message_id", explode_violations(*cases)
    )
