"""Data quality monitors for the feed: daily volume, label conflicts and duplicate fact keys.

Each monitor is a single streaming aggregation, by fact key or at two levels, such as per day and
per batch within a day. All state is in the state store, and each micro-batch appends one changelog
row per updated group. Cost therefore scales with micro-batch size rather than history size, and
writes are append-only. Each monitor has a function that reads its current result from the changelog.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from natalis.functions.rules import HAS_FACT_KEY, IS_COMPLETE
from natalis.operators.grouping import aggregate, last_per_key, union_all
from natalis.operators.joins import skew_join
from natalis.schema import (
    DIMENSIONS,
    FACT_JOIN_KEY,
    FACT_KEY,
    Table,
    build_column_types,
)
from natalis.sources.scratch import materialize
from natalis.sources.store import Snapshot, Store
from natalis.star import StarSchema
from natalis.streaming.key_state import PACKED_MEASURES, aggregate_by_fact_key
from natalis.streaming.sink import IS_NEW, TAKEN_AT, Changes, start_store_sink


def _count_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


_MEMBER_COLUMNS = ["dimension", "member_key"]
_ORDINAL_BOUNDS = ("min(ordinal) AS first_ordinal", "max(ordinal) AS last_ordinal")
_DAY_SUMS = {
    "row_count": "count(*)",
    "births": "coalesce(sum(births), 0)",
    "stored_year_rows": "count(stored)",
    "incomplete_rows": f"count_if(NOT {IS_COMPLETE})",
}

DAY_UPDATES = Table(
    "day_updates", {"sent_day": "date"} | _count_columns("new_batches", *_DAY_SUMS)
)
CONFLICT_UPDATES = Table(
    "conflict_updates",
    dict.fromkeys([*_MEMBER_COLUMNS, "label", "known_label"], "string")
    | _count_columns("row_count", "first_ordinal", "last_ordinal"),
)
# One row per micro-batch, duplicate key and ``measures`` value, with its ``row_count``, minimum
# ``ordinal`` and the key's running totals. A key's initial row is not written if it had no duplicate
# in its own micro-batch; ``like_opening`` indicates whether that row had the same measures.
_KEY_TOTALS = ("arrivals", "first_ordinal", "last_ordinal")
DUPLICATE_UPDATES = Table(
    "repeat_updates",
    build_column_types(*FACT_KEY, like_opening="boolean")
    | _count_columns("measures", "row_count", "ordinal", *_KEY_TOTALS),
)
_MERGED_TOTALS = (
    "max(arrivals) AS arrivals",
    "min(first_ordinal) AS first_ordinal",
    "max(last_ordinal) AS last_ordinal",
)


def watch_daily_arrivals(
    store: Store, feed: DataFrame, years: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_arrivals`` by the producer's send date; late batches update past dates."""
    enriched_df = feed.join(years.selectExpr("year", "true AS stored"), "year", "left")
    enriched_df = enriched_df.selectExpr(
        "*", "CAST(sent_at AS DATE) AS sent_day", TAKEN_AT
    )
    agg_exprs = (f"{expr} AS {name}" for name, expr in _DAY_SUMS.items())

    def process_batch(batch_df: DataFrame, _: Snapshot) -> Changes:
        new_batches_expr = "count_if(is_new AND NOT whole) AS new_batches"
        daily_df = aggregate(
            batch_df, ["sent_day"], new_batches_expr, *map(_group_total_expr, _DAY_SUMS)
        )
        return Changes({DAY_UPDATES: daily_df})

    aggregated_df = _aggregate_two_levels(
        enriched_df, ["sent_day"], ["batch_id"], *agg_exprs, IS_NEW
    )
    return start_store_sink(
        aggregated_df, store, "daily_arrivals", process_batch, interval
    )


def daily_arrivals(snapshot: Snapshot) -> DataFrame:
    """Return daily totals of rows, batches, births, rows for stored years and incomplete rows."""
    row_count_expr, *other_exprs = (
        f"max_by({name}, row_count) AS {name}" for name in _DAY_SUMS
    )
    batch_count_expr = "sum(new_batches) AS batch_count"
    return aggregate(
        snapshot.read(DAY_UPDATES),
        ["sent_day"],
        row_count_expr,
        batch_count_expr,
        *other_exprs,
    )


def watch_label_conflicts(
    store: Store, feed: DataFrame, star: StarSchema, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``label_conflicts``: labels that differ from a key's stored or first-seen label."""
    unpivot_exprs = {
        d: (f"'{d.name}'", f"CAST({d.key} AS STRING)", d.label) for d in DIMENSIONS
    }
    stack_args = ", ".join(", ".join(columns) for columns in unpivot_exprs.values())
    labels_df = feed.selectExpr(
        "ordinal", f"stack(2, {stack_args}) AS (dimension, member_key, label)"
    )
    stored_labels_df = union_all(
        star.members(dimension)
        .selectExpr(*columns)
        .toDF(*_MEMBER_COLUMNS, "stored_label")
        for dimension, columns in unpivot_exprs.items()
    )

    def process_batch(batch_df: DataFrame, _: Snapshot) -> Changes:
        batch_df = materialize(batch_df)
        known_df = batch_df.filter("whole").join(
            stored_labels_df, _MEMBER_COLUMNS, "left"
        )
        known_df = known_df.selectExpr(
            *_MEMBER_COLUMNS, "coalesce(stored_label, label) AS known_label"
        )
        joined_df = skew_join(
            batch_df.filter("NOT whole"), known_df, _MEMBER_COLUMNS, spread_by="label"
        )
        return Changes({CONFLICT_UPDATES: joined_df.filter("label <> known_label")})

    agg_exprs = (
        "min_by(label, ordinal) AS label",
        "count(*) AS row_count",
        *_ORDINAL_BOUNDS,
    )
    aggregated_df = _aggregate_two_levels(
        labels_df.dropna(), _MEMBER_COLUMNS, ["label"], *agg_exprs
    )
    return start_store_sink(
        aggregated_df, store, "label_conflicts", process_batch, interval
    )


def label_conflicts(snapshot: Snapshot) -> DataFrame:
    """Return each conflicting label with the known label, its row count and its ordinal range."""
    return last_per_key(
        snapshot.read(CONFLICT_UPDATES), [*_MEMBER_COLUMNS, "label"], "row_count"
    )


def watch_duplicate_keys(
    store: Store, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Track duplicate fact keys over the stream's entire history, for ``get_duplicate_keys``."""

    def process_batch(batch_df: DataFrame, _: Snapshot) -> Changes:
        batch_df = materialize(batch_df)
        duplicate_keys_df = batch_df.filter("arrivals > 1").select(
            *FACT_KEY, *_KEY_TOTALS, "opening"
        )
        detail_df = batch_df.filter("arrivals IS NULL").select(
            *FACT_KEY, "ordinal", "measures"
        )
        duplicates_df = skew_join(
            detail_df, duplicate_keys_df, FACT_JOIN_KEY, spread_by="ordinal"
        )
        duplicates_df = duplicates_df.selectExpr(
            "*", "measures = opening AS like_opening", "1L AS row_count"
        )
        return Changes({DUPLICATE_UPDATES: _merge_duplicate_updates(duplicates_df)})

    keyed_df = feed.filter(HAS_FACT_KEY)
    totals_df = aggregate_by_fact_key(
        keyed_df,
        arrivals="count(*)",
        first_ordinal="min(ordinal)",
        last_ordinal="max(ordinal)",
        opening="min_by(measures, taken_at)",
    )
    # Detail rows bypass the aggregation, so the state store needs no entry per version of a key.
    passthrough_df = keyed_df.selectExpr(*FACT_KEY, "ordinal", PACKED_MEASURES)
    combined_df = union_all(
        [totals_df.filter("arrivals > 1").drop("is_new"), passthrough_df]
    )
    return start_store_sink(
        combined_df, store, "duplicate_keys", process_batch, interval
    )


def get_duplicate_keys(snapshot: Snapshot) -> DataFrame:
    """Return duplicate keys; ``restated`` counts rows whose measures differ from the first row."""
    first_matches_unwritten = """max(arrivals) > sum(row_count)
        AND (min(first_ordinal) < min(ordinal) OR min_by(like_opening, ordinal))"""
    identical_count_expr = f"""IF({first_matches_unwritten},
        1 + sum(IF(like_opening, row_count, 0)), min_by(row_count, ordinal))"""
    versions_df = _merge_duplicate_updates(snapshot.read(DUPLICATE_UPDATES))
    return aggregate(
        versions_df,
        FACT_KEY,
        *_MERGED_TOTALS,
        f"max(arrivals) - {identical_count_expr} AS restated",
    )


def _merge_duplicate_updates(updates_df: DataFrame) -> DataFrame:
    """Merge the rows of ``DUPLICATE_UPDATES`` that have the same key and measures."""
    return aggregate(
        updates_df,
        [*FACT_JOIN_KEY, "measures"],
        "sum(row_count) AS row_count",
        "min(ordinal) AS ordinal",
        "bool_or(like_opening) AS like_opening",
        *_MERGED_TOTALS,
    )


def _aggregate_two_levels(
    df: DataFrame, keys: Sequence[str], detail_keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Aggregate by ``keys`` (subtotals, flagged ``whole``) and by ``keys`` plus ``detail_keys``."""
    detail_exprs = (f"IF(whole, NULL, {name}) AS by_{name}" for name in detail_keys)
    exploded_df = df.selectExpr("*", "explode(array(true, false)) AS whole")
    return aggregate(exploded_df, [*keys, "whole", *detail_exprs], *agg_exprs)


def _group_total_expr(name: str) -> str:
    return f"max(IF(whole, {name}, NULL)) AS {name}"
