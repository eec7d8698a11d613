"""Tests for source targets, the distribution of shard quotas, and end-to-end mixing."""

import re
from collections import Counter

import numpy as np
import pytest

from natalis.llm.jobs import repeating_weights
from natalis.llm.mixing import MixSettings, capped_targets, mix_sources, split_quotas
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import bag, collect_tuples

ROWS = [
    (n, generate_text(n, 5 + n * 7 % 60), ("a", "a", "b", "c", "a", None)[n % 6])
    for n in range(600)
]
SMALL_SETTINGS = MixSettings(block_words=50, shard_words=4000)


def size(text: str | None) -> int:
    return len(re.findall(r"[^ \t-\r]+", text or ""))


def test_capped_targets_redistribute_excess_to_other_sources():
    assert capped_targets([10, 100, 290], [5, 2, 1], 1.5, 2) == [20, 200, 380]
    assert capped_targets([10, 200, 190], [5, 2, 2], 1.5, 2) == [20, 290, 290]
    assert capped_targets([0, 10, 90], [1, 1, 0], 1.5, 2) == [0, 20, 0]


def test_split_quotas_assigns_each_block_once_across_equal_shards():
    quotas = np.array([700, 0, 3, 298])
    allocations = list(split_quotas(quotas, 13, range(13), seed=1))
    offsets, counts = (
        np.array([allocation[i] for allocation in allocations]) for i in (1, 2)
    )
    assert (counts.sum(axis=0) == quotas).all() and set(counts.sum(axis=1)) == {77}
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    ((shard, _, shard_counts),) = split_quotas(quotas, 13, range(9, 10), seed=1)
    assert shard == 9 and (shard_counts == counts[9]).all()


def test_shard_counts_follow_hypergeometric_distribution():
    samples = [
        next(split_quotas(np.array([30, 70]), 5, range(3, 4), seed))[2][0]
        for seed in range(3000)
    ]
    assert np.mean(samples) == pytest.approx(20 * 0.3, abs=0.1)
    assert np.var(samples) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.1)


def test_sources_meet_targets_regardless_of_partitioning(spark, as_if_large):
    mix = mix_sources(documents(spark, ROWS), repeating_weights, SMALL_SETTINGS)
    per_document_pdf = mix.per_document().toPandas().fillna({"source": "~"})
    rows = mix.rows.collect()
    source_sizes = [
        sum(size(text) for _, text, source in ROWS if source == name)
        for name in [*"abc", None]
    ]
    targets = capped_targets(source_sizes, [5, 2, 1, 5], 1.5, 2)
    by_source = per_document_pdf.groupby("source")
    assert list(by_source.source_size.first()) == source_sizes
    assert list(by_source.taken.sum()) == [round(target) for target in targets]
    assert (per_document_pdf.taken <= 2 * per_document_pdf["size"]).all()

    output_word_counts = Counter()
    for row in rows:
        assert (
            ROWS[row.doc_id][1].startswith(row.text)
            and size(row.text) == row.draw.words
        )
        output_word_counts[row.doc_id] += size(row.text)
    assert output_word_counts == Counter(
        dict(zip(per_document_pdf.doc_id, per_document_pdf.taken))
    )
    shard_source_counts = Counter((row.draw.shard, row.source) for row in rows)
    assert len(shard_source_counts) == 4 * -(
        -sum(targets) // SMALL_SETTINGS.shard_words
    )

    repartitioned_mix = mix_sources(
        documents(spark, ROWS[::-1]).repartition(5), repeating_weights, SMALL_SETTINGS
    )
    assert bag(repartitioned_mix.rows.collect()) == bag(rows)


def test_whole_document_sampling_is_within_half_a_document_of_target(spark):
    settings = MixSettings(volume=0.5, whole_documents=True)
    rows = collect_tuples(
        mix_sources(documents(spark, ROWS), {"a": 1}, settings).rows.drop("draw")
    )
    assert set(rows) <= {row for row in ROWS if row[2] == "a"}
    assert (
        abs(sum(size(row[1]) for row in rows) - sum(size(row[1]) for row in ROWS) / 2)
        <= 32
    )


def test_handles_edge_case_rows(spark):
    rows = EDGE_CASE_ROWS + [(1, "one two three four", "copies")] * 50
    mix = mix_sources(
        with_conflicting_columns(documents(spark, rows), "draw", "lot"),
        repeating_weights,
    )
    doc_stats = mix.per_document().collect()
    assert bag(row[:2] for row in doc_stats) == bag(
        (doc_id, size(text)) for doc_id, text, _ in rows
    )
    assert abs(sum(row.taken - 1.5 * row.size for row in doc_stats)) <= 2
    assert collect_tuples(mix.rows.select("key", "lot", "size").distinct()) == [
        ("mine",) * 3
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_words(spark, texts):
    mix = mix_sources(documents(spark, texts), repeating_weights)
    assert mix.rows.collect() == []
    assert [row.taken for row in mix.per_document().collect()] == [0] * len(texts)
