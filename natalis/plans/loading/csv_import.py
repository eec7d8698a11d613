"""Import CSV files as one batch per file, and export the tables in the same format."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from natalis.functions.csv_format import quote_field
from natalis.functions.digest import multiset_digest
from natalis.operators.grouping import union_all
from natalis.operators.joins import skew_join
from natalis.plans.loading.batches import (
    ADDED_COUNTS,
    LOAD_LOG,
    BatchValidation,
    next_batch_id,
)
from natalis.plans.reports import text
from natalis.plans.reports.consolidated import check_year_count, consolidated_report
from natalis.schema import COLUMN_TYPES, CSV_LINES, DIMENSIONS, FLAT_FIELDS, Table
from natalis.sources import csv_files
from natalis.sources.scratch import materialize, scratch_scope, write_table
from natalis.sources.store import Progress, Rows
from natalis.sources.warehouse import Warehouse
from natalis.star import StarSchema

# All lines of each rejected file, retained for repair. The file's first error is in the load log.
REJECTED_LINES = Table("rejected_lines", CSV_LINES.columns | {"file_name": "string"})
# The ``failed_check`` value for a skipped file.
SKIPPED = "skipped"


class ExportMismatch(RuntimeError):
    """The exported files do not match the source rows when read back."""


def import_csv(warehouse: Warehouse, path: str, multi_line: bool = False) -> DataFrame:
    """Import a CSV file, or a directory's files in name order, and return each file's outcome.

    Empty and hidden files are not read and are reported as ``SKIPPED``.
    """
    scanned = csv_files.scan_text(warehouse.spark.read, path, multi_line)
    skipped = csv_files.find_skipped_files(warehouse.spark, path)
    return import_text(warehouse, scanned, skipped, multi_line)


@scratch_scope()
def import_text(
    warehouse: Warehouse,
    scanned: DataFrame,
    skipped: Mapping[str, str],
    multi_line: bool = False,
    order: str = csv_files.ORDER_BY_NAME,
    progress: Progress | None = None,
) -> DataFrame:
    """Import complete files from a ``scan_text`` result, parsing on read and staging once.
    Log the ``skipped`` files with their reasons."""

    def parse_lines(raw_lines: DataFrame) -> DataFrame:
        line_expr = csv_files.strip_carriage_return("line") if multi_line else "line"
        return csv_files.convert_fields(csv_files.split_fields(raw_lines, line_expr))

    snapshot = warehouse.snapshot()
    first_batch_id = next_batch_id(snapshot)
    lines = csv_files.number_lines(
        parse_lines(scanned), first_batch_id + len(skipped), order
    )
    rows = csv_files.as_batches(
        csv_files.join_quoted_lines(lines, parse_lines) if multi_line else lines
    )

    def plan_import(star: StarSchema) -> Rows:
        tables = _plan_files(lines, rows, star)
        if skipped:
            skipped_entries = skipped_log(warehouse.spark, skipped, first_batch_id)
            tables[LOAD_LOG] = tables[LOAD_LOG].unionByName(skipped_entries)
        return tables

    return file_outcomes(
        warehouse.insert(plan_import, progress, snapshot).read(LOAD_LOG)
    )


@scratch_scope()
def import_lines(
    warehouse: Warehouse, lines: DataFrame, progress: Progress | None = None
) -> DataFrame:
    """Import complete files from ``file_id``, ``line_no``, ``line`` and optional ``file_name``."""
    rows = materialize(csv_files.typed_rows(csv_files.split_records(lines)))
    if "file_name" not in lines.columns:
        lines = lines.selectExpr("*", "CAST(NULL AS STRING) AS file_name")
    commit = warehouse.insert(lambda star: _plan_files(lines, rows, star), progress)
    return file_outcomes(commit.read(LOAD_LOG))


def _plan_files(
    lines: DataFrame, rows: DataFrame, star: StarSchema
) -> dict[Table, DataFrame]:
    validation = BatchValidation.of(rows, star)
    files = lines.selectExpr("file_id AS batch_id", "file_name AS source").distinct()
    rejected_files = validation.rejected.toDF("file_id")
    rejected_lines = skew_join(
        lines, rejected_files, ["file_id"], "left_semi", spread_by="line_no"
    )
    return validation.tables(files) | {REJECTED_LINES: rejected_lines}


def skipped_log(
    spark: SparkSession, skipped: Mapping[str, str], first_batch_id: int
) -> DataFrame:
    """Build the load log rows for skipped files."""
    rows = [
        (batch_id, file_name, 0, False, None, SKIPPED, reason, *[0] * len(ADDED_COUNTS))
        for batch_id, (file_name, reason) in enumerate(skipped.items(), first_batch_id)
    ]
    return spark.createDataFrame(rows, LOAD_LOG.ddl).coalesce(1)


def file_outcomes(log: DataFrame) -> DataFrame:
    """Convert load log rows to file outcomes, mapping batches to files and ordinals to lines."""
    return log.selectExpr(
        "batch_id AS file_id",
        "source AS file_name",
        "loaded",
        "first_bad_ordinal AS first_bad_line",
        *ADDED_COUNTS,
        "failed_check",
        "message",
    )


def csv_to_report(
    spark: SparkSession,
    csv_path: str,
    root: str,
    num_years: int,
    multi_line: bool = False,
) -> DataFrame:
    """Create a warehouse at ``root``, import the files and report on ``num_years`` years.

    Writes ``rejected_files``, ``report`` and the rendered ``report_text`` alongside the tables.
    """
    check_year_count(num_years)
    warehouse = Warehouse.create(spark, root)
    return _report_import(
        warehouse, import_csv(warehouse, csv_path, multi_line), num_years
    )


def lines_to_report(lines: DataFrame, root: str, num_years: int) -> DataFrame:
    """Run the ``csv_to_report`` pipeline on files provided as numbered lines."""
    check_year_count(num_years)
    warehouse = Warehouse.create(lines.sparkSession, root)
    return _report_import(warehouse, import_lines(warehouse, lines), num_years)


def _report_import(
    warehouse: Warehouse, outcomes: DataFrame, num_years: int
) -> DataFrame:
    root = warehouse.root
    rejected_files = outcomes.filter("NOT loaded").drop("loaded", *ADDED_COUNTS)
    rejected_files.write.parquet(f"{root}/rejected_files")
    report = write_table(
        consolidated_report(warehouse.star(), num_years), f"{root}/report"
    )
    text.write_text(text.render_page(report), f"{root}/report_text")
    return report


def csv_line() -> str:
    """Return a SQL expression that serialises the nine flat fields in the input CSV format."""
    fields = (
        (
            quote_field(field)
            if COLUMN_TYPES[field] == "string"
            else f"CAST({field} AS STRING)"
        )
        for field in FLAT_FIELDS
    )
    return f"concat_ws(',', {', '.join(fields)})"


@scratch_scope()
def export_csv(star: StarSchema, path: str) -> None:
    """Write the view as CSV files and raise ``ExportMismatch`` if they do not round-trip.

    The files are read back with the import reader and compared by digest to avoid a join.
    """
    view = star.view()
    csv_files.write_csv(view, path)
    written = view.selectExpr(
        *(f"CAST({field} AS STRING) AS {field}" for field in FLAT_FIELDS)
    )
    read_back = _read_exported_csv(view.sparkSession, path, _has_line_breaks(star))
    digest = multiset_digest(FLAT_FIELDS)
    expected, actual = (
        written.selectExpr(digest).union(read_back.selectExpr(digest)).collect()
    )
    if expected != actual:
        raise ExportMismatch(f"The files in {path} do not read back as the stored rows")


def _read_exported_csv(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    if multi_line:
        return csv_files.read_csv(spark, path, multi_line)
    # No record can equal the header, so filter it by value and skip line numbering and staging.
    lines = csv_files.scan_text(spark.read, path, multi_line)
    return csv_files.split_fields(lines.filter(lines.line != ",".join(FLAT_FIELDS)))


def _has_line_breaks(star: StarSchema) -> bool:
    member_text = union_all(
        star.members(dimension).selectExpr(
            f"concat({dimension.key}, {dimension.label}) AS text"
        )
        for dimension in DIMENSIONS
    )
    return not member_text.filter(r"text RLIKE r'[\r\n]'").isEmpty()
