"""Streaming jobs over a directory of tables.

Each job backfills one streaming query from a table in ``instalments`` micro-batches, restarting the
query between them, and returns its output. The query's tables, checkpoint and ``inbox`` are stored
under ``out``, so it can be restarted from there to process new deliveries.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from natalis.functions.metrics import METRICS
from natalis.plans.loading.batches import LOAD_LOG
from natalis.plans.reports.figures import get_current_metrics
from natalis.schema import (
    CSV_LINES,
    FACT_COLUMNS,
    FEED,
    MESSAGES,
    STATE_YEAR,
    YEARS,
    Table,
)
from natalis.sources.dataset import Dataset
from natalis.sources.scratch import new_shared_path
from natalis.sources.store import Snapshot, Store
from natalis.sources.warehouse import FACTS_WITH_LINEAGE, Warehouse
from natalis.streaming import (
    corrections,
    csv_load,
    feed_load,
    feed_monitors,
    inbox,
    running_report,
)

DEFAULT_MICRO_BATCHES = 2

# The column that defines arrival order for each input table.
_ARRIVAL_ORDER = {FEED: "ordinal", MESSAGES: "message_id", CSV_LINES: "file_id"}


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    instalments: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Load incoming CSV files into a copy of the stored tables, and return the inserted facts.

    The input is a table of numbered lines. Use ``csv_load.watch_csv_folder`` to ingest a directory
    of raw CSV files.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.create(
        spark, out or new_shared_path(spark, "warehouse"), dataset.star
    )
    initial_snapshot = warehouse.snapshot()
    final_snapshot = _backfill(
        dataset, CSV_LINES, warehouse, csv_load.watch_csv_lines, instalments
    )
    inserted_df = final_snapshot.read_after(
        FACTS_WITH_LINEAGE, initial_snapshot.version
    )
    return inserted_df.selectExpr(
        "batch_id AS file_id", "ordinal AS line_no", *FACT_COLUMNS
    )


def concurrent_loads(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    instalments: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Load the feed's batches through an inbox that supports concurrent producers, and return the
    load log. Concurrent readers see only complete batches."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.create(
        spark, out or new_shared_path(spark, "warehouse"), dataset.star
    )
    snapshot = _backfill(
        dataset, FEED, warehouse, feed_load.watch_batches, instalments, "batch_id"
    )
    return snapshot.read(LOAD_LOG).drop("source")


def stream_running_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    instalments: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Return provisional metrics per state and year over stored facts and new feed facts."""
    dataset = Dataset(spark, data_dir)
    store = _open_store(spark, out)
    start_query = partial(running_report.watch_state_figures, facts=dataset.facts)
    _backfill(dataset, FEED, store, start_query, instalments)
    return get_current_metrics(store).selectExpr(
        *STATE_YEAR, "added_facts AS new_facts", *METRICS, "is_listed AS listed"
    )


def stream_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    instalments: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Return the feed rows that push a state's yearly births over the 200,000 report threshold."""
    dataset = Dataset(spark, data_dir)
    start_query = partial(
        running_report.watch_state_figures, facts=dataset.facts, alerts=True
    )
    return _backfill(
        dataset, FEED, _open_store(spark, out), start_query, instalments
    ).read(running_report.ALERTS)


def stream_label_conflicts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    instalments: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Return state names and education labels that conflict with the stored or first-seen value."""
    dataset = Dataset(spark, data_dir)
    start_query = partial(feed_monitors.watch_label_conflicts, star=dataset.star)
    snapshot = _backfill(
        dataset, FEED, _open_store(spark, out), start_query, instalments
    )
    return feed_monitors.label_conflicts(snapshot)


def stream_duplicate_keys(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    instalments: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Return duplicate fact keys, each with the number of duplicates that change a measure."""
    dataset = Dataset(spark, data_dir)
    start_query = feed_monitors.watch_duplicate_keys
    snapshot = _backfill(
        dataset, FEED, _open_store(spark, out), start_query, instalments
    )
    return feed_monitors.get_duplicate_keys(snapshot)


def stream_daily_arrivals(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    instalments: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Return feed volume by send date, with counts of rows for stored years and incomplete rows."""
    dataset = Dataset(spark, data_dir)
    start_query = partial(feed_monitors.watch_daily_arrivals, years=dataset.read(YEARS))
    snapshot = _backfill(
        dataset, FEED, _open_store(spark, out), start_query, instalments
    )
    return feed_monitors.daily_arrivals(snapshot)


def stream_fact_corrections(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    instalments: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Return the latest version and the version count of each directly sent fact."""
    dataset = Dataset(spark, data_dir)
    start_query = corrections.watch_corrections
    snapshot = _backfill(
        dataset, MESSAGES, _open_store(spark, out), start_query, instalments
    )
    return corrections.get_latest_versions(snapshot).drop("sent_at")


def _open_store(spark: SparkSession, out: str | None) -> Store:
    return Store(spark, out or new_shared_path(spark, "monitor"))


def _backfill(
    dataset: Dataset,
    table: Table,
    store: Store,
    start_query: Callable[[Store, DataFrame], StreamingQuery],
    instalments: int,
    order_col: str | None = None,
) -> Snapshot:
    inbox_dir = f"{store.root}/inbox"

    def resume_query() -> StreamingQuery:
        return start_query(store, inbox.arrivals(dataset.spark, inbox_dir, table))

    inbox.backfill(
        dataset.read(table),
        order_col or _ARRIVAL_ORDER[table],
        inbox_dir,
        resume_query,
        instalments,
    )
    return store.snapshot()
