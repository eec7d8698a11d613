"""The persisted star schema, supporting a single writer and concurrent readers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from natalis.operators.grouping import aggregate, union_all
from natalis.schema import (
    DIMENSIONS,
    FACT_COLUMNS,
    FACTS,
    LEVELS,
    MEASURES,
    STAR_TABLES,
    STATES,
    YEARS,
    Table,
    build_column_types,
)
from natalis.sources.scratch import scratch_scope
from natalis.sources.store import Progress, Rows, Snapshot, Store
from natalis.star import StarSchema

_EXACT_SUMS = (
    "coalesce(sum(births), 0) AS births",
    "CAST(coalesce(sum(CAST(mother_average_age AS DECIMAL(10,1))), 0) AS DECIMAL(20,1)) AS age_sum",
    "CAST(coalesce(sum(CAST(average_birth_weight AS DECIMAL(10,1))), 0) AS DECIMAL(20,1))"
    " AS weight_sum",
)

# The fact table with lineage columns, which are null for facts not loaded from a batch.
FACTS_WITH_LINEAGE = Table(
    FACTS.name,
    build_column_types(*FACT_COLUMNS, "batch_id", "ordinal"),
    FACTS.partition,
)


def read_star(snapshot: Snapshot) -> StarSchema:
    return StarSchema(*map(snapshot.read, STAR_TABLES))


class Warehouse(Store):
    """A store containing the three dimension tables and the fact table."""

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, initial_data: StarSchema | None = None
    ) -> Warehouse:
        """Create four empty tables in a new location, and append ``initial_data`` if given."""
        warehouse = cls(spark, root)
        if warehouse.snapshot().version:
            raise FileExistsError(f"There is a warehouse at {root} already")
        empty_snapshot = Snapshot(
            warehouse, 1, {table.name: {} for table in STAR_TABLES}
        )
        warehouse.publish(empty_snapshot)
        if initial_data is not None:
            empty_snapshot.append(initial_data.tables)
        return warehouse

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open the existing warehouse at ``root``."""
        warehouse = cls(spark, root)
        if not warehouse.snapshot().version:
            raise FileNotFoundError(f"There is no warehouse at {root}")
        return warehouse

    def star(self) -> StarSchema:
        """Return the star schema as of the latest commit, isolated from later commits."""
        return read_star(self.snapshot())

    def insert(
        self,
        build_rows: Callable[[StarSchema], Rows],
        progress: Progress | None = None,
        base: Snapshot | None = None,
    ) -> Snapshot:
        """Append the rows ``build_rows`` derives from the stored tables, and return only those.

        Raises ``CommitConflict`` if anything was committed after ``base``, which defaults to the
        latest snapshot at call time.
        """
        base = base or self.snapshot()
        with scratch_scope():
            staged = self.stage(build_rows(read_star(base)), base.version + 1)
        return replace(staged, version=base.commit(staged, progress).version)

    def compact(self, *tables: Table) -> None:
        """Compact the four star schema tables and any extra ``tables`` into one segment each."""
        super().compact(STATES, YEARS, LEVELS, FACTS_WITH_LINEAGE, *tables)


def summarize_tables(star: StarSchema) -> DataFrame:
    """Return dimension row counts, plus fact counts and exact measure sums per year."""
    dimension_counts = [
        df.selectExpr(f"'{table.name}' AS table_name", "count(*) AS row_count")
        for table, df in star.tables.items()
        if table is not FACTS
    ]
    totals_df = aggregate(star.facts, ["year"], "count(*) AS row_count", *_EXACT_SUMS)
    return union_all(
        [totals_df.selectExpr(f"'{FACTS.name}' AS table_name", "*"), *dimension_counts]
    )


def member_totals(star: StarSchema) -> DataFrame:
    """Return every member of the three dimensions with its fact count and exact measure sums."""
    keys = {"year": "year"} | {
        dimension.name: dimension.key for dimension in DIMENSIONS
    }
    dimension_dfs = {"year": star.years} | {
        dim.name: star.members(dim).withColumnRenamed(dim.label, "label")
        for dim in DIMENSIONS
    }
    member_cols = ["dimension", "member_key"]
    members_df = union_all(
        dimension_dfs[name].selectExpr(
            f"'{name}' AS dimension", f"string({key}) AS member_key", "*"
        )
        for name, key in keys.items()
    )
    stack_args = ", ".join(f"'{name}', string({key})" for name, key in keys.items())
    facts_df = star.facts.selectExpr(
        f"stack(3, {stack_args}) AS (dimension, member_key)", *MEASURES
    )
    facts_df = union_all([facts_df, members_df.select(*member_cols)])
    totals_df = aggregate(
        facts_df, member_cols, "count(births) AS fact_count", *_EXACT_SUMS
    )
    return members_df.select(*member_cols, "label", "leap").join(totals_df, member_cols)
