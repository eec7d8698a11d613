"""Permissive load for feeds too large to reject outright: quarantine invalid rows with a reason.

Rows go through the ``null_value``, ``gender``, ``state``, ``education`` and ``duplicate_key``
checks in order. Each check sees only rows that passed the earlier ones, so an invalid row does not
reserve a label or key.

Labels account for most of a row's size. A valid row's label is either null or the known label for
its key, so it is replaced with a flag for deduplication and restored only for quarantined rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from natalis.functions.rules import IS_COMPLETE, KNOWN_GENDER
from natalis.operators.grouping import first_per_key, union_all
from natalis.operators.joins import skew_join
from natalis.operators.task_size import small_tasks
from natalis.plans.loading.dimensions import new_years
from natalis.plans.quality.labels import DimensionMembers
from natalis.schema import DIMENSIONS, FEED, YEARS, Dimension, Table
from natalis.sources.scratch import materialize
from natalis.sources.store import Rows
from natalis.sources.warehouse import FACTS_WITH_LINEAGE, Warehouse
from natalis.star import StarSchema, flag_first_new_rows

QUARANTINE = Table("quarantine", FEED.columns | {"reason": "string"})

_ROW_REJECTION_REASON = (
    f"IF({IS_COMPLETE}, IF({KNOWN_GENDER}, NULL, 'gender'), 'null_value')"
)


def load_with_quarantine(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Load the valid rows and quarantine the rest; return each ``ordinal`` with its ``outcome``."""
    commit = warehouse.insert(lambda star: _plan_load(feed, star))
    loaded = commit.read(FACTS_WITH_LINEAGE).selectExpr(
        "ordinal", "'loaded' AS outcome"
    )
    return loaded.union(commit.read(QUARANTINE).select("ordinal", "reason"))


def _plan_load(feed: DataFrame, star: StarSchema) -> Rows:
    rows = feed.selectExpr(*FEED.columns, f"{_ROW_REJECTION_REASON} AS reason")
    new_members, lookups = {}, {}
    for dimension in DIMENSIONS:
        key_labels = _distinct_key_labels(rows.filter("reason IS NULL"), dimension)
        members = DimensionMembers.of(key_labels, star, dimension)
        new_members[dimension] = materialize(members.admitted().drop("ordinal"))
        lookups[dimension] = members.stored.unionByName(new_members[dimension])
        rows = _check_labels(rows, key_labels, lookups[dimension], dimension)

    valid = _without_labels(rows.filter("reason IS NULL"))
    existing_facts = star.facts_near(feed)
    with small_tasks(feed, existing_facts):
        flagged = materialize(
            flag_first_new_rows(valid.drop("reason"), existing_facts, "ordinal")
        )
    facts = flagged.filter("is_first")
    duplicates = flagged.filter("NOT is_first").selectExpr(
        "*", "'duplicate_key' AS reason"
    )
    referenced_members = {
        dimension.table: df.join(facts.select(dimension.key).distinct(), dimension.key)
        for dimension, df in new_members.items()
    }
    return referenced_members | {
        YEARS: new_years(facts, star.years),
        FACTS_WITH_LINEAGE: facts,
        QUARANTINE: union_all(
            [rows.filter("reason IS NOT NULL"), _with_labels(duplicates, lookups)]
        ),
    }


def _distinct_key_labels(rows: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the first occurrence of each (key, label) pair, including null labels."""
    pair_columns = [dimension.key, dimension.label]
    return materialize(first_per_key(rows, pair_columns, "ordinal", ["batch_id"]))


def _check_labels(
    rows: DataFrame, key_labels: DataFrame, lookup: DataFrame, dimension: Dimension
) -> DataFrame:
    """Fill a null ``reason`` with the dimension name if the key is unknown or the label conflicts.

    Rows are joined only to the invalid (key, label) pairs, which are few even in a large dimension.
    """
    key, label = dimension.key, dimension.label
    # Wrap the label in a struct to make the join null-safe.
    label_struct = f"struct({label}) AS spelling"
    lookup = lookup.withColumnRenamed(label, "known_label")
    invalid = (
        skew_join(key_labels, lookup, [key], "left", spread_by=label)
        .filter(f"known_label IS NULL OR {label} <> known_label")
        .selectExpr(key, label_struct, f"'{dimension.name}' AS fault")
    )
    keyed_rows = rows.selectExpr("*", label_struct)
    return (
        skew_join(
            keyed_rows,
            materialize(invalid),
            [key, "spelling"],
            "left",
            spread_by="ordinal",
        )
        .withColumn("reason", coalesce("reason", "fault"))
        .drop("spelling", "fault")
    )


def _without_labels(rows: DataFrame) -> DataFrame:
    flags = (
        f"{dimension.label} IS NOT NULL AS has_{dimension.label}"
        for dimension in DIMENSIONS
    )
    return rows.selectExpr("*", *flags).drop(
        *(dimension.label for dimension in DIMENSIONS)
    )


def _with_labels(rows: DataFrame, lookups: dict[Dimension, DataFrame]) -> DataFrame:
    for dimension, members in lookups.items():
        label = dimension.label
        rows = skew_join(rows, members, [dimension.key], spread_by="ordinal")
        rows = rows.withColumn(label, expr(f"IF(has_{label}, {label}, NULL)"))
    return rows
