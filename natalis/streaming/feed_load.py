"""Streaming ingestion of typed batches from multiple producers.

Producers never write to the warehouse directly. They move completed deliveries into a shared inbox
at any time, and a single stream loads all pending deliveries in one commit. No locks or retries are
needed, constraints are validated against all earlier data, and readers see only complete batches.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from natalis.plans.loading.batches import load_batches
from natalis.sources.warehouse import Warehouse
from natalis.streaming import sink


def watch_batches(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Load a stream of feed rows. Each batch must arrive in a single delivery.

    If two batches conflict, the one delivered first is loaded; within a micro-batch, the lower
    ``batch_id`` takes precedence. Producers can check each batch's outcome in the load log.
    """
    return sink.start(
        feed, warehouse, "batches", partial(load_batches, warehouse), interval
    )
