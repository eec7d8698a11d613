"""Tests that Bloom-filtered joins match plain joins, even with a heavily undersized filter."""

import pytest
from pyspark.sql.functions import length

from natalis.llm import frames
from natalis.llm.frames import (
    join_results,
    join_sparse_results,
    fetch_rows_by_key,
    bloom_prefilter,
    row_key,
    checkpoint_and_cleanup,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import bag

ROWS = [(n, generate_text(n, 5), "web") for n in range(300)] + EDGE_CASE_ROWS


@pytest.fixture(params=[1, frames.MAX_FILTER_WORDS])
def any_filter_size(request, monkeypatch):
    monkeypatch.setattr(frames, "MAX_FILTER_WORDS", request.param)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).toDF("key")
    keys_df = checkpoint_and_cleanup(spark.range(1000).toDF("key"))
    passed, rejected = (
        bag(bloom_prefilter(df, keys_df, how=how)) for how in ("left_semi", "left_anti")
    )
    assert passed >= bag(keys_df) and passed + rejected == bag(df)
    assert rejected.total() > 0.98 * 19_000


@pytest.mark.parametrize("chosen", ["doc_id IS NULL OR doc_id % 2 = 0", "false"])
def test_sparse_join_matches_left_join(spark, as_if_large, any_filter_size, chosen):
    docs_df = with_conflicting_columns(documents(spark, ROWS), "found")
    results_df = docs_df.filter(chosen).select(
        row_key().alias("key"), length("text").alias("found")
    )
    results_df = checkpoint_and_cleanup(results_df.distinct())
    actual_df = join_sparse_results(docs_df, row_key(), results_df)
    expected_df = join_results(docs_df, row_key(), results_df)
    assert actual_df.dtypes == expected_df.dtypes and bag(actual_df) == bag(expected_df)


def test_fetch_rows_by_key_returns_each_matching_row_once(
    spark, as_if_large, any_filter_size
):
    keyed_df = documents(spark, ROWS).select(row_key().alias("key"), "doc_id", "text")
    lookup_keys_df = checkpoint_and_cleanup(
        keyed_df.filter("doc_id IS NULL OR doc_id >= 200").select("key").distinct()
    )
    expected = {row[:2] for row in ROWS if row[0] is None or row[0] >= 200}
    assert bag(fetch_rows_by_key(keyed_df, lookup_keys_df).drop("key")) == bag(expected)
