"""Normalising batch load: atomically split each flat batch into dimension rows and facts.

The result is equivalent to loading sequentially by ``batch_id`` and then ``ordinal``, where one
invalid row rejects its whole batch. All batches are validated together: ``faults`` reduces the rows
to claims, and only conflicting claims are resolved in order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from natalis.functions.calendar import is_leap_year
from natalis.operators.claims import failing_batches, filter_to_batches, exclude_batches
from natalis.operators.grouping import aggregate, first_per_key, union_all
from natalis.operators.joins import skew_join
from natalis.operators.task_size import small_tasks
from natalis.plans.loading import faults
from natalis.plans.loading.faults import MEMBER_STEPS
from natalis.schema import (
    COLUMN_TYPES,
    EDUCATION,
    FLAT_FIELDS,
    STATE,
    YEARS,
    Dimension,
    Table,
    build_column_types,
)
from natalis.sources.scratch import materialize
from natalis.sources.store import Progress, Rows, Snapshot
from natalis.sources.warehouse import FACTS_WITH_LINEAGE, Warehouse
from natalis.star import StarSchema

ADDED_COUNTS = ("facts_added", "states_added", "years_added", "levels_added")

# One row per submitted batch. ``source`` is its source file, if known.
LOAD_LOG = Table(
    "load_log",
    build_column_types(
        "batch_id",
        source="string",
        row_count="bigint",
        loaded="boolean",
        first_bad_ordinal="bigint",
        failed_check="string",
        message="string",
        **dict.fromkeys(ADDED_COUNTS, "bigint"),
    ),
)


class BatchRejected(ValueError):
    """A batch failed validation. ``error`` has its first_bad_ordinal, failed_check and message."""

    def __init__(self, error: Row):
        super().__init__(error.message)
        self.error = error


def next_batch_id(snapshot: Snapshot) -> int:
    """Return the highest batch ID in the load log plus one, or 1 if the log is empty."""
    return (
        snapshot.read(LOAD_LOG).selectExpr("coalesce(max(batch_id), 0) + 1").first()[0]
    )


def load_batches(
    warehouse: Warehouse, rows: DataFrame, progress: Progress | None = None
) -> DataFrame:
    """Load the valid batches in one commit and return the log rows for all submitted batches.

    ``rows`` has ``batch_id``, ``ordinal`` and the nine flat fields, and is scanned four times. The
    result also includes the warehouse ``version`` created by the commit.
    """
    commit = warehouse.insert(
        lambda star: BatchValidation.of(rows, star).tables(), progress
    )
    return commit.read(LOAD_LOG).selectExpr("*", f"{commit.version}L AS version")


def load_batch(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Load ``rows`` as a single batch, or raise ``BatchRejected`` without changing anything.

    Only the nine flat fields are required; the batch is assigned the next batch ID. Rows are
    validated in ``ordinal`` order if that column exists. Otherwise all rows get ordinal 0, and any
    of them can supply the label for a new key.
    """
    snapshot = warehouse.snapshot()
    ordinal_expr = "ordinal" if "ordinal" in rows.columns else "0L AS ordinal"
    rows = rows.selectExpr(
        f"{next_batch_id(snapshot)}L AS batch_id",
        ordinal_expr,
        *(
            f"CAST({field} AS {COLUMN_TYPES[field]}) AS {field}"
            for field in FLAT_FIELDS
        ),
    )

    def plan_load(star: StarSchema) -> Rows:
        validation = BatchValidation.of(rows, star)
        if error := validation.first_errors().first():
            raise BatchRejected(error)
        return validation.tables()

    return warehouse.insert(plan_load, base=snapshot).read(LOAD_LOG)


def dry_run(rows: DataFrame, star: StarSchema) -> DataFrame:
    """Validate each batch in isolation; return whether it would load and its first error."""
    summary = faults.summarise_batches(rows)
    claim_errors = faults.claim_faults(faults.build_claims(rows, summary, star))
    errors = faults.row_faults(summary).unionByName(claim_errors)
    batches = aggregate(
        faults.batch_years(summary), ["batch_id"], "sum(row_count) AS row_count"
    )
    return batches.join(faults.first_errors(errors), "batch_id", "left").selectExpr(
        "batch_id",
        "row_count",
        "first_bad_ordinal IS NULL AS would_load",
        "first_bad_ordinal",
        "failed_check",
        "message",
    )


@dataclass(frozen=True)
class BatchValidation:
    """The result of validating the batches in ``rows`` against ``star``.

    ``holdings`` maps each resource to the first accepted batch that claims it (``holder``) and the
    value it claims (``held_value``).
    """

    rows: DataFrame
    star: StarSchema
    batch_years: DataFrame
    row_faults: DataFrame
    claims: DataFrame
    rejected: DataFrame
    holdings: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, star: StarSchema) -> BatchValidation:
        summary = faults.summarise_batches(rows)
        batch_years = faults.batch_years(summary)
        row_errors = faults.row_faults(summary)
        with small_tasks(rows):
            claims = materialize(faults.build_claims(rows, summary, star))
        rejected = _rejected_batches(row_errors, claims)
        accepted_claims = exclude_batches(claims.filter("value IS NOT NULL"), rejected)
        holdings = first_per_key(
            accepted_claims, ["resource", "step"], "batch_id", ["value"]
        )
        holdings = materialize(
            holdings.toDF("resource", "step", "holder", "held_value")
        )
        return cls(rows, star, batch_years, row_errors, claims, rejected, holdings)

    def first_errors(self) -> DataFrame:
        """Return the first error of each rejected batch."""
        claims = filter_to_batches(self.claims, self.rejected)
        claims = skew_join(
            claims, self.holdings, ["resource", "step"], "left", spread_by="batch_id"
        )
        claim_errors = faults.claim_faults(
            claims, "IF(holder < batch_id, held_value, NULL)"
        )
        return faults.first_errors(self.row_faults.unionByName(claim_errors))

    def tables(self, sources: DataFrame | None = None) -> dict[Table, DataFrame]:
        """Return the rows to append to the four star schema tables and the load log.

        ``sources`` maps each ``batch_id`` to its ``source`` and may include empty batches.
        """
        new_members = {
            "states_added": self._new_members(STATE),
            "years_added": self._new_years(),
            "levels_added": self._new_members(EDUCATION),
        }
        facts = self.rows.select(*FACTS_WITH_LINEAGE.columns)
        batch_sizes = aggregate(
            self.batch_years, ["batch_id"], "sum(row_count) AS size"
        )
        return {
            STATE.table: new_members["states_added"],
            YEARS: new_members["years_added"],
            EDUCATION.table: new_members["levels_added"],
            FACTS_WITH_LINEAGE: exclude_batches(facts, self.rejected, batch_sizes),
            LOAD_LOG: self._log(new_members, sources),
        }

    def _new_members(self, dimension: Dimension) -> DataFrame:
        key_step, _ = MEMBER_STEPS[dimension.name]
        return self.holdings.filter(f"step = {key_step}").selectExpr(
            "holder AS batch_id",
            f"CAST(resource AS {COLUMN_TYPES[dimension.key]}) AS {dimension.key}",
            f"held_value AS {dimension.label}",
        )

    def _new_years(self) -> DataFrame:
        loaded_years = exclude_batches(self.batch_years, self.rejected)
        new_years = loaded_years.join(self.star.years, "year", "left_anti")
        return aggregate(
            new_years,
            ["year"],
            "min(batch_id) AS batch_id",
            f"{is_leap_year('year')} AS leap",
        )

    def _log(
        self, new_members: dict[str, DataFrame], sources: DataFrame | None
    ) -> DataFrame:
        dfs = [self.batch_years.selectExpr("*", "CAST(NULL AS STRING) AS source")]
        dfs += [
            df.selectExpr("batch_id", f"1 AS {column}")
            for column, df in new_members.items()
        ]
        dfs += [] if sources is None else [sources]
        batches = aggregate(
            union_all(dfs),
            ["batch_id"],
            "max(source) AS source",
            "coalesce(sum(row_count), 0) AS row_count",
            *(f"count({column}) AS {column}" for column in new_members),
        )
        return batches.join(self.first_errors(), "batch_id", "left").selectExpr(
            "*",
            "first_bad_ordinal IS NULL AS loaded",
            "IF(loaded, row_count, 0) AS facts_added",
        )


def _rejected_batches(row_errors: DataFrame, claims: DataFrame) -> DataFrame:
    """Return batches that are invalid in isolation or fail given the earlier accepted batches."""
    conflicts = claims.filter("value <> coalesce(stored_value, own_value)")
    invalid_batches = row_errors.select("batch_id").union(conflicts.select("batch_id"))
    invalid_batches = materialize(invalid_batches.distinct())
    pending_claims = claims.filter("value IS NOT NULL OR own_value IS NULL").selectExpr(
        "concat(resource, ' ', step) AS resource", "batch_id", "value"
    )
    return invalid_batches.union(
        failing_batches(exclude_batches(pending_claims, invalid_batches))
    )
