"""Insert or upsert individual fact messages directly into the fact table.

Messages have no labels, so they cannot add dimension members. Duplicate delivery is possible.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from natalis.functions.rules import IS_COMPLETE, IS_WELL_FORMED, KNOWN_GENDER
from natalis.operators.grouping import aggregate, first_per_key, union_all
from natalis.operators.joins import skew_join
from natalis.plans.quality.keys import HAS_PARENTS, with_parent_flags
from natalis.schema import (
    FACT_JOIN_KEY,
    FACT_KEY,
    FACTS,
    MEASURES,
    MESSAGES,
    Table,
    build_column_types,
)
from natalis.sources.scratch import materialize
from natalis.sources.store import Rows
from natalis.sources.warehouse import FACTS_WITH_LINEAGE, Warehouse, read_star
from natalis.star import StarSchema, facts_near

INSERT_LOG = Table("insert_log", build_column_types("message_id", outcome="string"))
INVALID_MESSAGES = Table("invalid_messages", MESSAGES.columns | {"reason": "string"})
# Every message that was the latest for its key on arrival.
APPLIED_MESSAGES = Table("applied_messages", MESSAGES.columns, FACTS.partition)

# Latest version per key. Nulls sort first, so a message without a timestamp counts as the oldest.
LATEST_VERSION = f"max(struct(sent_at, message_id, {', '.join(MEASURES)}))"

_ROW_ERROR_CASES = (
    f"WHEN NOT {KNOWN_GENDER} THEN 'gender' WHEN NOT {IS_COMPLETE} THEN 'null_value'"
)


def with_rejection_reason(messages: DataFrame, star: StarSchema) -> DataFrame:
    """Add ``reason``: why a message is invalid regardless of existing facts, or null if valid."""
    reason = f"CASE {_ROW_ERROR_CASES} WHEN NOT {HAS_PARENTS} THEN 'no_parent' END"
    return with_parent_flags(messages, star).selectExpr(
        *messages.columns, f"{reason} AS reason"
    )


def insert_facts(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Treat each message as a separate insert, in ``message_id`` order, and return its ``outcome``.

    The outcome is the first failed check out of gender, null_value, duplicate_key and no_parent, or
    inserted if all pass. A rejected message does not reserve its key.
    """
    return warehouse.insert(lambda star: _plan_inserts(messages, star)).read(INSERT_LOG)


def _plan_inserts(messages: DataFrame, star: StarSchema) -> Rows:
    deduped = first_per_key(
        messages.filter(IS_WELL_FORMED), FACT_JOIN_KEY, "message_id", MEASURES
    )
    existing_keys = star.facts_near(messages).selectExpr(*FACT_KEY, "true AS stored")
    candidates = with_parent_flags(deduped, star).join(
        existing_keys, FACT_JOIN_KEY, "left"
    )
    # A key-level error rejects every message for that key; otherwise the first one is inserted.
    error = f"CASE WHEN stored THEN 'duplicate_key' WHEN NOT {HAS_PARENTS} THEN 'no_parent' END"
    candidates = materialize(
        candidates.selectExpr(
            *FACT_KEY, *MEASURES, "message_id AS first_id", f"{error} AS refusal"
        )
    )
    outcome = f"""CASE {_ROW_ERROR_CASES}
        WHEN refusal IS NOT NULL THEN refusal
        WHEN message_id = first_id THEN 'inserted' ELSE 'duplicate_key' END"""
    key_status = candidates.drop(*MEASURES)
    log = skew_join(
        messages.distinct(), key_status, FACT_JOIN_KEY, "left", spread_by="message_id"
    )
    return {
        FACTS: candidates.filter("refusal IS NULL"),
        INSERT_LOG: log.selectExpr("message_id", f"{outcome} AS outcome"),
    }


def upsert_facts(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Upsert the latest valid message for each key and quarantine invalid messages.

    Previously applied messages are also considered, so a late arrival never overwrites a newer one.
    Returns each key's latest message with its ``action``: inserted, updated or confirmed. Only
    changed year partitions are rewritten, so replaying the same messages rewrites nothing.
    """
    snapshot = warehouse.snapshot()
    star = read_star(snapshot)
    validated = materialize(with_rejection_reason(messages, star))
    valid = validated.filter("reason IS NULL")
    applied = facts_near(snapshot.read(APPLIED_MESSAGES), star.years, valid)
    upserts = materialize(_resolve_upserts(valid, applied, star.facts_near(valid)))
    changes = upserts.filter("action <> 'confirmed'")
    # Safe to collect: these partition values are bounded by the size of the year dimension.
    changed_years = [row.year for row in changes.select("year").distinct().collect()]
    unchanged = snapshot.read(FACTS_WITH_LINEAGE).filter(
        col("year").isin(changed_years)
    )
    unchanged = unchanged.join(changes, FACT_JOIN_KEY, "left_anti")
    invalid = validated.filter("reason IS NOT NULL")
    snapshot.without(FACTS, changed_years).append(
        {
            FACTS_WITH_LINEAGE: union_all([unchanged, changes]),
            APPLIED_MESSAGES: upserts.filter("is_new"),
            INVALID_MESSAGES: invalid.join(
                snapshot.read(INVALID_MESSAGES), "message_id", "anti"
            ),
        }
    )
    return upserts.drop("sent_at", "is_new")


def _resolve_upserts(
    incoming: DataFrame, applied: DataFrame, facts: DataFrame
) -> DataFrame:
    latest = aggregate(
        union_all([incoming.withColumn("arrived", lit(True)), applied]),
        FACT_JOIN_KEY,
        f"{LATEST_VERSION} AS latest",
        f"{LATEST_VERSION} FILTER (WHERE arrived IS NULL) AS earlier",
        "bool_or(arrived) AS arrived",
    ).filter("arrived")
    latest = latest.selectExpr(
        *FACT_KEY, "latest.*", "NOT latest <=> earlier AS is_new"
    )
    measures = f"struct({', '.join(MEASURES)})"
    action = f"""CASE WHEN stored IS NULL THEN 'inserted'
        WHEN stored = {measures} THEN 'confirmed' ELSE 'updated' END"""
    existing_facts = facts.selectExpr(*FACT_KEY, f"{measures} AS stored")
    return latest.join(existing_facts, FACT_JOIN_KEY, "left").selectExpr(
        *FACT_KEY, *MEASURES, f"{action} AS action", "message_id", "sent_at", "is_new"
    )
