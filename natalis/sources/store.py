"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so a store adds a minimal commit protocol. Spark writes each
change to new segment directories, and a versioned manifest then lists the active segments::

    <root>/<table>/segment=<id>/[<partition>=<value>/]part-*.parquet
    <root>/_commits/<version>/manifest.json

Files are never overwritten or deleted. Readers see only complete commits, and a failed writer
leaves only unreferenced segments. Only one writer is supported at a time. On file systems with
atomic directory renames, such as HDFS and POSIX, a concurrent writer fails with ``CommitConflict``
and leaves the tables unchanged.

Every row is written with ``load_no``, the version created by its commit.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from natalis.schema import Table
from natalis.session import run_in_parallel
from natalis.sources.files import Location

LOAD_NO = "load_no"

Rows = Mapping[Table, DataFrame]
Progress = Mapping[str, int | str]


class CommitConflict(Exception):
    """Another writer has committed since the snapshot was taken."""


@dataclass(frozen=True)
class Store:
    """Versioned tables under one root path. A new store is at version 0, with all tables empty."""

    spark: SparkSession
    root: str

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the tables as of the latest commit."""
        version = self._latest_version()
        if version == 0:
            return Snapshot(self)
        manifest = self._manifest(version)
        return Snapshot(self, version, manifest["segments"], manifest["progress"])

    def stage(self, table_dfs: Rows, load_no: int) -> Snapshot:
        """Write one uncommitted segment per table, visible only through the returned snapshot."""
        segment = f"s{uuid4().hex}"

        def write_segment(table: Table) -> None:
            df = table_dfs[table].select(
                *table.columns, lit(load_no).cast("long").alias(LOAD_NO)
            )
            partition_cols = [table.partition] if table.partition else []
            if partition_cols:
                df = df.hint("rebalance", *partition_cols)
            df.write.partitionBy(*partition_cols).parquet(
                f"{self.root}/{table.name}/segment={segment}"
            )

        run_in_parallel(self.spark, write_segment, table_dfs)
        return Snapshot(
            self, segments={table.name: {segment: []} for table in table_dfs}
        )

    def publish(self, snapshot: Snapshot) -> None:
        """Publish ``snapshot`` as the next version, or raise ``CommitConflict`` if it exists."""
        token = uuid4().hex
        manifest = {
            "token": token,
            "segments": snapshot.segments,
            "progress": snapshot.progress,
        }
        self._at(f"_pending/{token}/manifest.json").create_text(json.dumps(manifest))
        self._at(f"_pending/{token}").rename_to(
            self._at(f"_commits/{snapshot.version}")
        )
        # Renaming onto an existing directory can succeed by nesting inside it, so verify the token.
        if self._manifest(snapshot.version)["token"] != token:
            raise CommitConflict(
                f"Another writer has made version {snapshot.version} of {self.root}, which takes "
                "one writer at a time. Nothing was stored; run again when the other is done."
            )

    def compact(self, *tables: Table) -> None:
        """Compact each table into a single segment to speed up reads after many small commits."""
        snapshot = self.snapshot()
        table_dfs = {table: snapshot.read(table) for table in tables}
        for table in tables:
            snapshot = snapshot.without(table)
        snapshot.append(table_dfs)

    def _latest_version(self) -> int:
        """Binary search the contiguous versions for the latest, avoiding a directory listing."""

        def is_missing(version: int) -> bool:
            return not self._at(f"_commits/{version}/manifest.json").exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _manifest(self, version: int) -> dict:
        return json.loads(self._at(f"_commits/{version}/manifest.json").read_text())

    def _at(self, relative_path: str) -> Location:
        return Location(self.spark, f"{self.root}/{relative_path}")


@dataclass(frozen=True)
class Snapshot:
    """An immutable point-in-time view of a store.

    ``segments`` maps each table name to its segments, and each segment to the partitions superseded
    by later commits. ``progress`` holds the ingestion offset of each source, such as a stream.
    """

    store: Store
    version: int = 0
    segments: dict[str, dict[str, list]] = field(default_factory=dict)
    progress: dict[str, int | str] = field(default_factory=dict)

    def read(self, table: Table) -> DataFrame:
        spark = self.store.spark
        table_path = f"{self.store.root}/{table.name}"
        segments = self.segments.get(table.name)
        if not segments:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in table.columns.items()
            )
            return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        reader = spark.read.schema(f"{table.ddl}, segment string").option(
            "basePath", table_path
        )
        df = reader.parquet(
            *(f"{table_path}/segment={segment}" for segment in segments)
        )
        for segment, superseded_partitions in segments.items():
            if superseded_partitions:
                df = df.filter(
                    (col("segment") != segment)
                    | ~col(table.partition).isin(superseded_partitions)
                )
        return df.selectExpr(*table.columns)

    def segment_count(self, table: Table) -> int:
        return len(self.segments.get(table.name, ()))

    def read_numbered(self, table: Table) -> DataFrame:
        """Read a table with its ``load_no`` column, which is null for files that lack it."""
        return self.read(replace(table, columns={**table.columns, LOAD_NO: "bigint"}))

    def read_after(self, table: Table, load_no: int) -> DataFrame:
        """Read the rows inserted or rewritten by loads after ``load_no``."""
        return self.read_numbered(table).filter(col(LOAD_NO) > load_no).drop(LOAD_NO)

    def without(self, table: Table, partitions: list | None = None) -> Snapshot:
        """Return a snapshot excluding a table's rows, or some partitions, ahead of an overwrite."""
        retained = {} if partitions is None else self.segments.get(table.name, {})
        retained = {
            segment: sorted({*superseded, *partitions})
            for segment, superseded in retained.items()
        }
        return replace(self, segments=self.segments | {table.name: retained})

    def commit(self, staged: Snapshot, progress: Progress | None = None) -> Snapshot:
        """Publish this snapshot plus the staged segments, or raise ``CommitConflict``."""
        merged = {
            name: self.segments.get(name, {}) | new
            for name, new in staged.segments.items()
        }
        next_snapshot = Snapshot(
            self.store,
            self.version + 1,
            self.segments | merged,
            self.progress | (progress or {}),
        )
        self.store.publish(next_snapshot)
        return next_snapshot

    def append(self, table_dfs: Rows, progress: Progress | None = None) -> Snapshot:
        """Stage rows and commit them on top of this snapshot."""
        return self.commit(self.store.stage(table_dfs, self.version + 1), progress)
