"""Detect resent data by comparing a feed with the stored facts and with its own earlier batches."""

from pyspark.sql import DataFrame

from natalis.functions.digest import multiset_digest
from natalis.functions.rules import HAS_FACT_KEY
from natalis.operators.grouping import aggregate, union_all
from natalis.operators.joins import skew_join
from natalis.operators.overlap import count_shared_items
from natalis.schema import FACT_COLUMNS, FACT_KEY, FLAT_FIELDS, MEASURES
from natalis.sources.scratch import materialize


def reconcile(feed: DataFrame, facts: DataFrame) -> DataFrame:
    """Count the stored-only, feed-only, unchanged and changed fact keys per year and state.

    Uses the latest feed row for each key. The two sides are compared with a union and a single
    aggregation instead of an outer join.
    """
    incoming = feed.filter(HAS_FACT_KEY).select(*FACT_COLUMNS, "ordinal")
    stored = facts.selectExpr(
        *FACT_KEY, *(f"{name} AS stored_{name}" for name in MEASURES)
    )
    measures_match = " AND ".join(f"{name} <=> stored_{name}" for name in MEASURES)
    key_statuses = aggregate(
        union_all([incoming, stored]),
        FACT_KEY,
        "count(ordinal) > 0 AS in_feed",
        "count(ordinal) < count(*) AS in_store",
        *(f"max_by({name}, ordinal) AS {name}" for name in MEASURES),
        *(f"max(stored_{name}) AS stored_{name}" for name in MEASURES),
    ).selectExpr(
        "*",
        f"""CASE WHEN NOT in_feed THEN 'stored_only' WHEN NOT in_store THEN 'feed_only'
                 WHEN {measures_match} THEN 'same' ELSE 'changed' END AS status""",
    )
    statuses = ("stored_only", "feed_only", "same", "changed")
    births_diff = "IF(status = 'changed', CAST(births AS BIGINT) - stored_births, NULL)"
    return aggregate(
        key_statuses,
        ["year", "state_abbreviation"],
        *(f"count_if(status = '{status}') AS {status}" for status in statuses),
        f"coalesce(sum({births_diff}), 0) AS births_difference",
    )


def resent_batches(feed: DataFrame) -> DataFrame:
    """Return the batch pairs that share fact keys, with a shared key count and an exact-copy flag.

    One batch may overlap all the others, so the digests are attached with a skew join that spreads
    its pairs over several tasks.
    """
    pairs = materialize(
        count_shared_items(feed.filter(HAS_FACT_KEY), FACT_KEY, "batch_id")
    )
    digests = materialize(
        aggregate(feed, ["batch_id"], f"{multiset_digest(FLAT_FIELDS)} AS rows")
    )
    joined = pairs
    for join_key, other_key in (("batch_id", "earlier"), ("earlier", "batch_id")):
        key_counts = aggregate(pairs, [join_key], "count(*) AS size")
        side_digests = digests.toDF(join_key, f"{join_key}_rows")
        joined = skew_join(
            joined, side_digests, [join_key], spread_by=other_key, sizes=key_counts
        )
    return joined.selectExpr(
        "batch_id",
        "earlier AS earlier_batch_id",
        "shared AS shared_keys",
        "batch_id_rows = earlier_rows AS exact_copy",
    )
