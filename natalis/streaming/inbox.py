"""An inbox is a landing directory where each Parquet delivery arrives as a complete subdirectory."""

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from natalis.schema import Table
from natalis.session import settings

MAX_MICRO_BATCH_ROWS = 10_000_000_000

# Tracking the state store row count for progress metrics costs an extra lookup per write.
_DISABLE_STATE_ROW_TRACKING = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}


def file_stream_reader(
    spark: SparkSession, max_bytes: int | None = None
) -> DataStreamReader:
    """Return a reader for files of any age, oldest first, with about ``max_bytes`` per trigger.

    By default Spark ignores files more than a week older than the newest. That could skip late
    deliveries, which keep their original modification time when moved in.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def arrivals(
    spark: SparkSession, inbox: str, table: Table, max_bytes: int | None = None
) -> DataFrame:
    """Read the inbox as a stream using the table's declared schema.

    ``max_bytes`` can split a multi-file delivery across micro-batches. When it is set, each
    delivery must be a single file if the query requires complete batches or ordered rows.
    """
    return (
        file_stream_reader(spark, max_bytes)
        .schema(table.ddl)
        .parquet(inbox, recursiveFileLookup=True)
    )


def backfill(
    history: DataFrame,
    order: str,
    inbox: str,
    watch: Callable[[], StreamingQuery],
    instalments: int,
) -> None:
    """Backfill a streaming query from a table whose files need not be in arrival order.

    Rows are split by ``order`` into ``instalments`` ranges of roughly equal size, or more if they
    would exceed ``MAX_MICRO_BATCH_ROWS``, and written unchanged to a new ``inbox``. After each write
    the query resumes from its checkpoint, processes the range as one micro-batch and stops.
    """
    instalments = max(instalments, math.ceil(history.count() / MAX_MICRO_BATCH_ROWS))
    for batch_index, predicate in enumerate(
        _range_predicates(history, order, instalments)
    ):
        history.filter(predicate).write.parquet(f"{inbox}/backfill-{batch_index:05}")
        with settings(history.sparkSession, _DISABLE_STATE_ROW_TRACKING):
            watch().awaitTermination()


def _range_predicates(df: DataFrame, column: str, count: int) -> list[str]:
    """Build predicates that split ``df`` into ascending, similarly sized ranges of ``column``."""
    percentiles = ", ".join(f"{n / count}D" for n in range(count))
    quantiles_expr = f"percentile_approx({column}, array({percentiles}), {50 * count})"
    quantiles = df.selectExpr(quantiles_expr).first()[0]
    upper_bounds = [
        "false",
        *(f"{column} <= {bound}" for bound in (quantiles or [])[1:]),
        "true",
    ]
    return [
        f"{current} AND NOT {previous}" for previous, current in pairwise(upper_bounds)
    ]
