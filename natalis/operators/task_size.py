"""Reduce task sizes for operations that hold an in-memory entry for nearly every input row.

Spark sizes tasks by compressed bytes. A fact key takes a few bytes in a file or a shuffle but over
a hundred in a hash table, so a default-sized task can require gigabytes of memory.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from natalis.session import settings

TASK_BYTES = 8 << 20
# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_GROWTH = 3


@contextmanager
def small_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Temporarily limit partition size and scale the partition count with the size of ``inputs``.

    A task still reads at least one whole Parquet row group.
    """
    num_partitions = _SHUFFLE_GROWTH * sum(map(_source_bytes, inputs)) // TASK_BYTES + 1
    with ExitStack() as stack:
        # Configure each input's session: a micro-batch has its own session, and a table's file
        # splits are determined by the session that loaded it.
        for spark in {df.sparkSession for df in inputs}:
            conf = spark._jsparkSession.sessionState().conf()
            split_bytes = min(TASK_BYTES, conf.filesMaxPartitionBytes())
            overrides = {
                "spark.sql.files.maxPartitionBytes": split_bytes,
                "spark.sql.files.openCostInBytes": min(
                    split_bytes // 32, conf.filesOpenCostInBytes()
                ),
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": split_bytes,
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
                    num_partitions, conf.numShufflePartitions()
                ),
            }
            stack.enter_context(
                settings(spark, {k: str(v) for k, v in overrides.items()})
            )
        yield


def _source_bytes(rows: DataFrame) -> int:
    """Estimate the total bytes in the source tables of ``rows``, skipping any of unknown size."""
    query_execution = rows._jdf.queryExecution()
    default_size = (
        query_execution.sparkSession().sessionState().conf().defaultSizeInBytes()
    )
    leaves = query_execution.optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < default_size)
