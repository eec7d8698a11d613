"""Streaming provisional state metrics, with alerts when a state crosses the reporting threshold.

A feed row is counted if it is complete, has a known gender, and is the first occurrence of a fact
key that isn't already stored. Labels and batches are ignored, so the metrics may include rows that
a load will reject. Keys are deduplicated in the state of a streaming aggregation, so each
micro-batch accesses only its own keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from natalis.functions.rules import IS_WELL_FORMED
from natalis.operators.grouping import aggregate, first_per_key
from natalis.operators.joins import skew_join
from natalis.operators.ordering import assign_range_blocks, running_sum
from natalis.plans.reports import figures
from natalis.plans.reports.figures import STATE_AGGREGATES
from natalis.schema import (
    FACT_JOIN_KEY,
    STATE_THRESHOLD,
    STATE_YEAR,
    Table,
    build_column_types,
)
from natalis.sources.scratch import materialize
from natalis.sources.store import Snapshot, Store
from natalis.star import facts_near
from natalis.streaming.key_state import UNPACKED_MEASURES, aggregate_by_fact_key
from natalis.streaming.sink import Changes, start_store_sink

ALERTS = Table(
    "threshold_alerts",
    build_column_types(
        *STATE_YEAR, stored_births="bigint", ordinal="bigint", running_births="bigint"
    ),
)


def watch_state_figures(
    store: Store,
    feed: DataFrame,
    facts: DataFrame,
    alerts: bool = False,
    threshold: int = STATE_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Update ``figures.get_current_metrics(store)`` from ``facts`` and the streaming ``feed``.

    If ``alerts`` is set, the first row to push a state's yearly births above ``threshold`` is
    appended to ``ALERTS``. Alerts are never repeated or retracted, even if negative births follow.
    """

    def compute_changes(batch_df: DataFrame, snapshot: Snapshot) -> Changes:
        new_keys_df = materialize(batch_df.filter("is_new"))
        aggregates_df = snapshot.read(STATE_AGGREGATES)
        stored_df = facts_near(
            facts, aggregates_df.filter("stored_facts > 0"), new_keys_df
        )
        added_df = new_keys_df.join(stored_df, FACT_JOIN_KEY, "left_anti")
        added_df = added_df.select(*STATE_YEAR, "ordinal", "measures")
        # Materialize only when alerts are enabled; otherwise the added rows are read just once.
        added_df = (materialize(added_df) if alerts else added_df).selectExpr(
            "*", *UNPACKED_MEASURES
        )
        new_alerts = (
            {ALERTS: _find_threshold_crossings(added_df, snapshot, threshold)}
            if alerts
            else {}
        )
        return Changes(
            new_alerts,
            replace={
                STATE_AGGREGATES: figures.merge_added_facts(aggregates_df, added_df)
            },
        )

    figures.initialize_aggregates(store, facts)
    first_rows_df = aggregate_by_fact_key(
        feed.filter(IS_WELL_FORMED),
        ordinal="min(ordinal)",
        measures="min_by(measures, ordinal)",
    )
    return start_store_sink(
        first_rows_df, store, "state_figures", compute_changes, interval
    )


def _find_threshold_crossings(
    added_df: DataFrame, snapshot: Snapshot, threshold: int
) -> DataFrame:
    """Return the new alerts, sorting only the groups that could cross the threshold."""
    group_cols = list(STATE_YEAR)
    aggregates_df = snapshot.read(STATE_AGGREGATES).selectExpr(
        *group_cols, "stored_births", "births AS opening"
    )
    candidates_df = (
        aggregate(added_df, group_cols, "sum(greatest(births, 0)) AS gain")
        .join(aggregates_df, group_cols, "left")
        .fillna(0, ["stored_births", "opening"])
        .filter(f"stored_births <= {threshold:d} AND opening + gain > {threshold:d}")
        .join(snapshot.read(ALERTS), group_cols, "left_anti")
    )
    births_df = added_df.select(*group_cols, "ordinal", "births")
    births_df = skew_join(
        births_df, materialize(candidates_df), group_cols, spread_by="ordinal"
    )
    running_df = running_sum(
        assign_range_blocks(births_df, *group_cols, "ordinal"),
        "births",
        "gained",
        group_cols,
        "ordinal",
    )
    running_df = running_df.selectExpr("*", "opening + gained AS running_births")
    above_threshold_df = running_df.filter(f"running_births > {threshold:d}")
    return first_per_key(
        above_threshold_df, group_cols, "ordinal", ["stored_births", "running_births"]
    )
