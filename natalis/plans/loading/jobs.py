"""Load jobs that read from a directory of tables.

The input directory is never modified: jobs that load data first copy the existing tables into a new
warehouse at ``out``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from natalis.plans.loading import (
    batches,
    csv_import,
    dimensions,
    direct,
    history,
    quarantine,
    takeover,
)
from natalis.schema import (
    EDUCATION,
    FACT_JOIN_KEY,
    FACT_KEY,
    FLAT_FIELDS,
    MEASURES,
    STATE,
    YEARS,
)
from natalis.sources import csv_files
from natalis.sources.dataset import Dataset
from natalis.sources.scratch import new_shared_path, write_table
from natalis.sources.warehouse import (
    FACTS_WITH_LINEAGE,
    Warehouse,
    summarize_tables,
    member_totals,
    read_star,
)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the input CSV records into nine string fields, with their file and line number.

    Use ``csv_files.read_csv`` to read from a CSV file or directory path.
    """
    return csv_files.split_records(Dataset(spark, data_dir).csv_lines).drop("line")


def star_store(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Copy the existing tables into a new warehouse, reopen it and summarise its contents."""
    root = _create_warehouse_copy(Dataset(spark, data_dir), out).root
    return summarize_tables(Warehouse.open(spark, root).star())


def normalize_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the feed's batches in order, each atomically, and return the inserted facts.

    The first error of each rejected batch is written to the load log. ``batches.load_batch`` loads
    a single batch and raises that error instead.
    """
    data = Dataset(spark, data_dir)
    warehouse = _create_warehouse_copy(data, out)
    before = warehouse.snapshot()
    batches.load_batches(warehouse, data.feed)
    after = warehouse.snapshot()
    added = read_star(after).with_dimensions(
        after.read_after(FACTS_WITH_LINEAGE, before.version)
    )
    return added.select("ordinal", "batch_id", *FLAT_FIELDS, "leap")


def batch_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each batch in isolation without loading; return its status and first failure."""
    data = Dataset(spark, data_dir)
    return batches.dry_run(data.feed, data.star).drop("message")


def load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first error of each batch that would be rejected if the feed were loaded in
    order, taking earlier accepted batches into account. Nothing is loaded."""
    data = Dataset(spark, data_dir)
    return batches.BatchValidation.of(data.feed, data.star).first_errors()


def view_insert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Populate an empty warehouse from the denormalised view and then the feed, each as a single
    insert of only the nine flat fields. Return every dimension member with its fact totals.

    An insert that fails validation is logged as a warning and leaves the warehouse unchanged.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.create(spark, out or new_shared_path(spark, "warehouse"))
    for name, rows in {
        "view": data.star.view(),
        "feed": data.feed.select(*FLAT_FIELDS),
    }.items():
        try:
            batches.load_batch(warehouse, rows)
        except batches.BatchRejected as error:
            logging.getLogger(__name__).warning(
                "The %s was not inserted: %s", name, error
            )
    return member_totals(warehouse.star())


def store_repair(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Migrate the legacy tables to a consistent warehouse and return each row's outcome."""
    legacy = Dataset(spark, data_dir).legacy
    return takeover.migrate_legacy_tables(
        legacy, out or new_shared_path(spark, "warehouse")
    )


def csv_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Import each input CSV file atomically and return its outcome.

    Use ``csv_import.import_csv`` to import from a CSV file or directory path.
    """
    data = Dataset(spark, data_dir)
    outcomes = csv_import.import_lines(
        _create_warehouse_copy(data, out), data.csv_lines
    )
    return outcomes.select("file_id", "loaded", "first_bad_line", *batches.ADDED_COUNTS)


def csv_to_report(
    spark: SparkSession, data_dir: str, n: int = 150, out: str | None = None
) -> DataFrame:
    """Import the input CSV files into empty tables and report on the first ``n`` years.

    The rejected files and the rendered report are written alongside the tables.
    Use ``csv_import.csv_to_report`` to run from a CSV file or directory path.
    """
    lines = Dataset(spark, data_dir).csv_lines
    return csv_import.lines_to_report(
        lines, out or new_shared_path(spark, "warehouse"), n
    )


def view_csv_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the stored facts as CSV files, verify them, and return each fact's CSV line."""
    star = Dataset(spark, data_dir).star
    csv_import.export_csv(star, out or new_shared_path(spark, "export"))
    return star.view().selectExpr(*FACT_KEY, f"{csv_import.csv_line()} AS line")


def load_with_quarantine(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the feed's valid rows, quarantine the rest, and return each row's outcome."""
    data = Dataset(spark, data_dir)
    return quarantine.load_with_quarantine(_create_warehouse_copy(data, out), data.feed)


def direct_fact_insert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert the fact messages, enforcing all constraints, and return each message's outcome."""
    data = Dataset(spark, data_dir)
    return direct.insert_facts(_create_warehouse_copy(data, out), data.messages)


def fact_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the fact messages and return every fact with the action applied to it."""
    data = Dataset(spark, data_dir)
    warehouse = _create_warehouse_copy(data, out)
    actions = direct.upsert_facts(warehouse, data.messages).drop(*MEASURES)
    facts = warehouse.star().facts.join(actions, FACT_JOIN_KEY, "left")
    return facts.select(*FACT_KEY, *MEASURES, "action", "message_id").fillna(
        {"action": "kept"}
    )


def fact_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write every version of each fact with its validity interval.

    ``history.report_as_of`` builds point-in-time reports from this table.
    """
    data = Dataset(spark, data_dir)
    versions = history.fact_versions(data.star, data.messages)
    return write_table(versions, out or new_shared_path(spark, "history"))


def load_state_dim(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the state dimension, adding the feed's new states with their first-seen name."""
    data = Dataset(spark, data_dir)
    merged = dimensions.merge_members(data.feed, data.star, STATE)
    return write_table(merged, out or new_shared_path(spark, "states"))


def load_education_dim(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the education dimension, adding the feed's new codes with their first-seen label."""
    data = Dataset(spark, data_dir)
    merged = dimensions.merge_members(data.feed, data.star, EDUCATION)
    return write_table(merged, out or new_shared_path(spark, "levels"))


def load_year_dim(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the year dimension, adding the feed's new years with their leap year flag."""
    data = Dataset(spark, data_dir)
    merged = dimensions.merge_years(data.feed, data.read(YEARS))
    return write_table(merged, out or new_shared_path(spark, "years"))


def _create_warehouse_copy(data: Dataset, out: str | None) -> Warehouse:
    return Warehouse.create(
        data.spark, out or new_shared_path(data.spark, "warehouse"), data.star
    )
