"""Track each directly sent fact's latest version across late, unordered and duplicate messages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from natalis.functions.rules import IS_WELL_FORMED
from natalis.operators.grouping import aggregate, last_per_key
from natalis.plans.loading.direct import LATEST_VERSION
from natalis.schema import FACT_JOIN_KEY, FACT_KEY, MEASURES, Table, build_column_types
from natalis.sources.store import Snapshot, Store
from natalis.streaming.sink import Changes, start_store_sink

# Changelog of each key's latest version, with one row per micro-batch that updated the key.
VERSION_UPDATES = Table(
    "version_updates",
    build_column_types(
        *FACT_KEY, "message_id", *MEASURES, "sent_at", versions="bigint"
    ),
)


def watch_corrections(
    store: Store, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Stream well-formed messages into the changelog read by ``get_latest_versions``.

    The message IDs and each key's latest version are kept in the state store, so a micro-batch
    reads and writes only its own keys.
    """
    latest_df = aggregate(
        messages.filter(IS_WELL_FORMED).dropDuplicates(["message_id"]),
        FACT_JOIN_KEY,
        f"{LATEST_VERSION} AS latest",
        "count(*) AS versions",
    )

    def process_batch(batch_df: DataFrame, _: Snapshot) -> Changes:
        return Changes(
            {VERSION_UPDATES: batch_df.select(*FACT_KEY, "latest.*", "versions")}
        )

    return start_store_sink(latest_df, store, "corrections", process_batch, interval)


def get_latest_versions(snapshot: Snapshot) -> DataFrame:
    """Return the latest message and the number of ``versions`` for each fact key."""
    return last_per_key(snapshot.read(VERSION_UPDATES), FACT_JOIN_KEY, "versions")
