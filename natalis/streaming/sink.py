"""Exactly-once streaming sink for a store.

Each micro-batch's tables are committed atomically with its batch ID and the checkpoint's query ID.
If Spark replays a micro-batch after a crash, these IDs identify it as already committed and the
write is skipped.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from natalis.session import ROCKSDB_STATE, settings
from natalis.sources.files import Location
from natalis.sources.scratch import scratch_scope
from natalis.sources.store import Progress, Rows, Snapshot, Store

# When aggregating rows with ``TAKEN_AT``, ``IS_NEW`` is true in the micro-batch where a group first
# appears. ``current_timestamp()`` is constant within a micro-batch and unchanged on replay.
TAKEN_AT = "current_timestamp() AS taken_at"
IS_NEW = "min(taken_at) = max(taken_at) AS is_new"


class CheckpointMismatch(RuntimeError):
    """Raised when a stream's checkpoint doesn't match the progress committed to the store."""

    def __init__(self, checkpoint_path: str):
        super().__init__(
            f"{checkpoint_path} is missing, outdated or another stream's, so it can't tell what is "
            "stored already. Restore it, or watch only the new deliveries under another name."
        )


@dataclass(frozen=True)
class Changes:
    """The table appends and overwrites that one micro-batch applies to a store."""

    append: Rows = field(default_factory=dict)
    replace: Rows = field(default_factory=dict)

    def commit(self, snapshot: Snapshot, progress: Progress) -> None:
        for table in self.replace:
            snapshot = snapshot.without(table)
        snapshot.append({**self.append, **self.replace}, progress)


def start(
    stream_df: DataFrame,
    store: Store,
    name: str,
    commit_batch: Callable[[DataFrame, Progress], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``commit_batch(batch_df, progress)`` once per micro-batch.

    The callback must persist ``progress``. The query runs in update mode, so for an aggregation
    each micro-batch contains only the groups that received new rows.
    """
    checkpoint_path = f"{store.root}/_streams/{name}"
    query_id_key = f"{name}.id"

    def get_validated_query_id(stored_progress: Progress) -> str | None:
        metadata = Location(store.spark, f"{checkpoint_path}/metadata")
        query_id = json.loads(metadata.read_text())["id"] if metadata.exists() else None
        if name in stored_progress and (
            query_id is None or stored_progress.get(query_id_key, query_id) != query_id
        ):
            raise CheckpointMismatch(checkpoint_path)
        return query_id

    def commit_once(batch_df: DataFrame, batch_id: int) -> None:
        stored_progress = store.snapshot().progress
        progress = {
            name: batch_id,
            query_id_key: get_validated_query_id(stored_progress),
        }
        last_batch_id = stored_progress.get(name, -1)
        if batch_id < last_batch_id:
            raise CheckpointMismatch(checkpoint_path)
        if batch_id == last_batch_id:
            # A replayed micro-batch must still be evaluated for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            commit_batch(batch_df, progress)

    get_validated_query_id(store.snapshot().progress)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(commit_once)
        .outputMode("update")
        .trigger(**trigger)
    )
    with settings(stream_df.sparkSession, ROCKSDB_STATE):
        return writer.option("checkpointLocation", checkpoint_path).start()


def start_store_sink(
    stream_df: DataFrame,
    store: Store,
    name: str,
    compute_changes: Callable[[DataFrame, Snapshot], Changes],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that commits ``compute_changes(batch_df, snapshot)`` for each micro-batch."""

    def commit_batch(batch_df: DataFrame, progress: Progress) -> None:
        snapshot = store.snapshot()
        compute_changes(batch_df, snapshot).commit(snapshot, progress)

    return start(stream_df, store, name, commit_batch, interval)
