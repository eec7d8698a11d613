"""Fact history with validity intervals (SCD Type 2), for point-in-time reporting."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from natalis.operators.grouping import union_all
from natalis.operators.ordering import assign_range_blocks, running_sum, with_neighbour
from natalis.plans.loading.direct import with_rejection_reason
from natalis.plans.reports.consolidated import consolidated_report
from natalis.schema import FACT_COLUMNS, FACT_JOIN_KEY, FACT_KEY, MEASURES
from natalis.sources.scratch import materialize
from natalis.star import StarSchema

# Nulls sort first, so the order per key is: stored row, messages with no timestamp, then the rest.
_ORDER = (*FACT_JOIN_KEY, "sent_at", "message_id")


def fact_versions(star: StarSchema, messages: DataFrame) -> DataFrame:
    """Return the existing facts and their valid corrections with ``version``, ``valid_from`` and
    ``valid_to``. A message that leaves the measures unchanged does not create a version.

    Only corrected keys are sorted, using range blocks so a key can have any number of messages.
    """
    valid = materialize(
        with_rejection_reason(messages, star).filter("reason IS NULL").drop("reason")
    )
    corrected_keys = materialize(valid.select(*FACT_JOIN_KEY).distinct())
    existing = star.facts_near(corrected_keys).join(
        corrected_keys, FACT_JOIN_KEY, "left_semi"
    )
    fact, key = (
        f"struct({', '.join(columns)})" for columns in (FACT_COLUMNS, FACT_KEY)
    )
    order_by = ", ".join(_ORDER)

    rows = with_neighbour(
        assign_range_blocks(union_all([existing, valid]), *_ORDER),
        fact,
        "before",
        order_by,
    )
    rows = materialize(rows.filter(f"NOT before <=> {fact}").drop("before"))
    rows = materialize(
        running_sum(rows, "1", "version", FACT_JOIN_KEY, "sent_at, message_id")
    )
    rows = with_neighbour(
        rows, f"struct({key} AS key, sent_at)", "next", order_by, following=True
    )
    versions = rows.selectExpr("*", f"NOT next.key <=> {key} AS is_current")
    unchanged = star.facts.join(corrected_keys, FACT_JOIN_KEY, "left_anti")
    unchanged = unchanged.selectExpr("*", "1L AS version", "true AS is_current")
    return union_all([versions, unchanged]).selectExpr(
        *FACT_KEY,
        "version",
        *MEASURES,
        "message_id",
        "sent_at AS valid_from",
        "IF(is_current, NULL, next.sent_at) AS valid_to",
        "is_current",
    )


def report_as_of(
    star: StarSchema, versions: DataFrame, as_of: datetime, num_years: int
) -> DataFrame:
    """Return the consolidated report for ``num_years`` years at event time ``as_of``."""
    ts = f"TIMESTAMP_NTZ '{as_of.isoformat(' ')}'"
    active = versions.filter(
        f"(valid_from > {ts}) IS NOT TRUE AND (is_current OR valid_to > {ts})"
    )
    return consolidated_report(
        replace(star, facts=active.select(*FACT_COLUMNS)), num_years
    )
