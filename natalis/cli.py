"""The command line: create a warehouse, import CSV files, report, export, or run any job."""

import argparse
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from natalis.catalog import all_jobs
from natalis.plans.loading.batches import LOAD_LOG
from natalis.plans.loading.csv_import import (
    REJECTED_LINES,
    SKIPPED,
    export_csv,
    import_csv,
)
from natalis.plans.reports.text import report_text, write_text
from natalis.session import build_session
from natalis.sources.store import CommitConflict
from natalis.sources.warehouse import Warehouse
from natalis.streaming.csv_load import watch_csv_folder
from natalis.streaming.sink import CheckpointMismatch

_USER_ERRORS = (
    ValueError,
    FileExistsError,
    FileNotFoundError,
    AnalysisException,
    CommitConflict,
    CheckpointMismatch,
)


def _init(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create an empty warehouse."""
    Warehouse.create(spark, options.warehouse)


def _import(spark: SparkSession, options: argparse.Namespace) -> int:
    """Import a CSV file or folder; the exit status is 1 unless every file loads."""
    warehouse = Warehouse.open(spark, options.warehouse)
    outcomes = import_csv(warehouse, options.path, options.multi_line)
    status = 0
    for file in outcomes.orderBy("file_id").toLocalIterator():
        if file.loaded:
            print(f"{file.file_name}: {file.facts_added} facts loaded")
        else:
            rejected = f"rejected at line {file.first_bad_line}"
            outcome = SKIPPED if file.failed_check == SKIPPED else rejected
            print(f"{file.file_name}: {outcome}: {file.message}")
            status = 1
    return status


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import the CSV files that have arrived in a folder since the last time."""
    warehouse = Warehouse.open(spark, options.warehouse)
    watch_csv_folder(
        warehouse,
        options.path,
        options.multi_line,
        options.every,
        max_bytes=options.max_bytes,
    ).awaitTermination()


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print or write the consolidated report of the first years."""
    star = Warehouse.open(spark, options.warehouse).star()
    if options.collation:
        star = star.collated(options.collation)
    text = report_text(star, options.years)
    if options.out:
        write_text(text, options.out)
    else:
        for row in text.orderBy("line_no").toLocalIterator():
            print(row.line)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the warehouse's facts as CSV files that can be imported again."""
    export_csv(Warehouse.open(spark, options.warehouse).star(), options.path)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the small files that many loads have left."""
    Warehouse.open(spark, options.warehouse).compact(LOAD_LOG, REJECTED_LINES)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job on a folder of Parquet tables."""
    result = all_jobs()[options.job](spark, options.data_dir)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "natalis", description="Load and report birth statistics."
    )
    commands = parser.add_subparsers(required=True)

    def command(action, *arguments: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        sub.set_defaults(action=action)
        for argument in arguments:
            sub.add_argument(argument)
        return sub

    command(_init, "warehouse")
    load = command(_import, "warehouse", "path")
    watch = command(_watch, "warehouse", "path")
    for sub in (load, watch):
        sub.add_argument(
            "--multi-line", action="store_true", help="allow line breaks in quotes"
        )
    watch.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    watch.add_argument(
        "--max-bytes", type=int, help="load about this much in one commit at most"
    )
    report = command(_report, "warehouse")
    report.add_argument("years", type=int)
    report.add_argument(
        "--collation", help="sort labels by this Spark collation, such as UNICODE"
    )
    report.add_argument("--out", help="write the text to this new folder")
    command(_export, "warehouse", "path")
    command(_compact, "warehouse")
    run = command(_run)
    run.add_argument(
        "job", choices=all_jobs(), metavar="job", help="one of: %(choices)s"
    )
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result to this new folder, as Parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        return (
            options.action(SparkSession.getActiveSession() or build_session(), options)
            or 0
        )
    except _USER_ERRORS as error:
        parser.exit(2, f"natalis: {error}\n")
