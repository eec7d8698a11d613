"""Persisted aggregates per state and year, updated incrementally with late-arriving facts.

The table stores partial aggregates rather than final metrics, so an update matches a full rebuild.
Each commit records the fact table version it covers, so every fact is counted exactly once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from natalis.functions.metrics import (
    FACT_SUMS,
    METRICS_FROM_SUMS,
    SUM_TYPES,
    merge_sum_exprs,
)
from natalis.operators.grouping import aggregate, union_all
from natalis.plans.reports.sections import aggregate_sums
from natalis.schema import FACTS, STATE_THRESHOLD, STATE_YEAR, Table, build_column_types
from natalis.sources.store import LOAD_NO, Progress, Store
from natalis.sources.warehouse import Warehouse

# ``stored_births`` and ``stored_facts`` hold the initial baseline, or null if it had no facts.
STATE_AGGREGATES = Table(
    "state_figures",
    build_column_types(
        *STATE_YEAR, stored_births="bigint", stored_facts="bigint", **SUM_TYPES
    ),
)
_FACTS_VERSION = "facts_version"


def initialize_aggregates(
    store: Store, facts: DataFrame, progress: Progress | None = None
) -> None:
    """Initialize the aggregate table from ``facts``; do nothing if it is already initialized."""
    snapshot = store.snapshot()
    if not snapshot.segment_count(STATE_AGGREGATES):
        baseline_exprs = ("births AS stored_births", "fact_count AS stored_facts")
        aggregates = aggregate_sums(facts, *STATE_YEAR).selectExpr("*", *baseline_exprs)
        snapshot.append({STATE_AGGREGATES: aggregates}, progress)


def merge_added_facts(aggregates: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Merge ``new_facts`` into ``aggregates`` and return the full updated table."""
    return aggregate(
        union_all([aggregates, new_facts.selectExpr(*STATE_YEAR, *FACT_SUMS)]),
        STATE_YEAR,
        "max(stored_births) AS stored_births",
        "max(stored_facts) AS stored_facts",
        *merge_sum_exprs(),
    )


def refresh(store: Store, warehouse: Warehouse) -> None:
    """Refresh the aggregates in ``store`` from the warehouse, initializing them on the first call.

    Only facts written since the last refresh are aggregated; older facts are read just for their
    load number. A correction rewrites its whole year, so a year without older facts is recomputed.
    """
    target = store.snapshot()
    source = warehouse.snapshot()
    progress = {_FACTS_VERSION: source.version}
    if not target.segment_count(STATE_AGGREGATES):
        initialize_aggregates(store, source.read(FACTS), progress)
    elif target.progress[_FACTS_VERSION] < source.version:
        last_version = target.progress[_FACTS_VERSION]
        old_facts = source.read_numbered(FACTS).filter(
            f"coalesce({LOAD_NO}, 0) <= {last_version:d}"
        )
        intact_years = old_facts.selectExpr("year", "true AS intact").distinct()
        resets = {name: when(col("intact"), col(name)) for name in SUM_TYPES}
        valid = (
            target.read(STATE_AGGREGATES)
            .join(intact_years, "year", "left")
            .withColumns(resets)
        )
        aggregates = merge_added_facts(valid, source.read_after(FACTS, last_version))
        target.without(STATE_AGGREGATES).append(
            {STATE_AGGREGATES: aggregates}, progress
        )


def get_current_metrics(store: Store, threshold: int = STATE_THRESHOLD) -> DataFrame:
    """Return metrics per state and year, with baseline and current above-threshold flags."""
    aggregates = store.snapshot().read(STATE_AGGREGATES)
    return aggregates.selectExpr(
        *STATE_YEAR,
        "fact_count - coalesce(stored_facts, 0) AS added_facts",
        "stored_births",
        *METRICS_FROM_SUMS,
        f"(stored_births > {threshold:d}) IS TRUE AS was_listed",
        f"births > {threshold:d} AS is_listed",
    )
