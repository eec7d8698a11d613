"""Streaming CSV ingestion: each file is loaded atomically as it arrives.

Each file is validated against the whole warehouse, and files in one micro-batch load in order, so
the stored result does not depend on restarts or micro-batch size. A rejected file doesn't stop the
stream; its lines and its first error are recorded in the warehouse.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from natalis.plans.loading.batches import LOAD_LOG, next_batch_id
from natalis.plans.loading.csv_import import import_lines, import_text, skipped_log
from natalis.sources import csv_files
from natalis.sources.store import Progress
from natalis.sources.warehouse import Warehouse
from natalis.streaming import inbox, sink


def watch_csv_folder(
    warehouse: Warehouse,
    input_dir: str,
    multi_line: bool = False,
    interval: str | None = None,
    name: str = "csv_files",
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Ingest new files from ``input_dir``, ordered by modification time and then by name.

    Producers must move files in as soon as they are complete. Empty and hidden files are logged as
    skipped, at startup or with the next micro-batch. ``max_bytes`` is a soft limit on micro-batch
    size. Progress is checkpointed under ``name``, which must be unique per watched directory.
    """

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        skipped_files = _find_newly_skipped_files(warehouse, input_dir)
        import_text(
            warehouse,
            batch_df,
            skipped_files,
            multi_line,
            csv_files.ORDER_BY_ARRIVAL,
            progress,
        )

    if skipped_files := _find_newly_skipped_files(warehouse, input_dir):
        base = warehouse.snapshot()
        base.append(
            {LOAD_LOG: skipped_log(warehouse.spark, skipped_files, next_batch_id(base))}
        )
    text_df = csv_files.scan_text(
        inbox.file_stream_reader(warehouse.spark, max_bytes), input_dir, multi_line
    )
    return sink.start(text_df, warehouse, name, process_batch, interval)


def watch_csv_lines(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of numbered lines. Each file's lines must arrive in a single delivery."""
    return sink.start(
        lines, warehouse, "csv_lines", partial(import_lines, warehouse), interval
    )


def _find_newly_skipped_files(warehouse: Warehouse, input_dir: str) -> dict[str, str]:
    skipped_files = csv_files.find_skipped_files(warehouse.spark, input_dir)
    if skipped_files:
        log_df = warehouse.snapshot().read(LOAD_LOG)
        for row in (
            log_df.filter(log_df.source.isin(*skipped_files))
            .select("source")
            .distinct()
            .collect()
        ):
            del skipped_files[row.source]
    return skipped_files
