"""Tests comparing MinHash signatures with exact similarities, and clusters with brute force."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from natalis.llm.bag_minhash import Bags
from natalis.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import bag


def shingles(text: str | None) -> Counter:
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    bags, labels = [shingles(text) for _, text, _ in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        intersection_size = (
            min(bags[a], bags[b], key=len) & max(bags[b], bags[a], key=len)
        ).total()
        if 5 * intersection_size >= 4 * (
            bags[a].total() + bags[b].total() - intersection_size
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    doc_ids = [row[0] for row in rows]
    return [
        (
            doc_id,
            min(
                (
                    other_id
                    for other_id, other_label in zip(doc_ids, labels)
                    if other_label == label and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, label in zip(doc_ids, labels)
    ]


def mutate_text(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"typo{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("ours", "theirs"),
    [
        ([1], [1]),
        ([3], [7]),
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([1000, 5, 0, 2], [600, 90, 33, 2]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(ours, theirs):
    num_trials = 150
    weights = np.array([ours, theirs])
    tiled_weights = np.tile(weights, (num_trials, 1))
    rows, cols = np.nonzero(tiled_weights)
    elements = (rows // 2 * 10 + cols).astype(np.uint64)
    signatures = Bags(
        rows, elements, tiled_weights[rows, cols], 2 * num_trials
    ).signatures(100)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    exact = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert match_rates.mean() == pytest.approx(exact, abs=0.015)
    assert match_rates.var() == pytest.approx(exact * (1 - exact) / 100, rel=0.4)


@pytest.mark.parametrize("block_nodes", [1024, 4])
def test_clusters_match_brute_force_with_skewed_buckets(spark, as_if_hot, block_nodes):
    rng, texts = Random(0), []
    for _ in range(40):
        texts.append(mutate_text(generate_text(1, 150), 4, rng))
        for _ in range(3):
            texts.append(mutate_text(texts[-1], rng.randint(1, 5), rng))
    rows = [(n, text, "web") for n, text in enumerate(rng.sample(texts, len(texts)))]
    actual_df = near_duplicate_classes(
        documents(spark, rows), NearDuplicateSettings(block_nodes=block_nodes)
    )
    expected = brute_force_clusters(rows)
    assert 40 < len({class_id for _, class_id in expected}) < 120
    assert bag(actual_df.select("doc_id", "class_id")) == bag(expected)


def test_deduplication_handles_threshold_repeated_shingles_and_edge_cases(spark):
    words = generate_text(1, 104).split()
    texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    texts += [
        "a b c d e " * 10,
        "a b c d e " * 11,
        "a b c d e " * 30,
        "One  two",
        "one TWO",
        "one",
    ]
    rows = [(n, text, "web") for n, text in enumerate(texts)] + EDGE_CASE_ROWS
    docs_df = with_conflicting_columns(documents(spark, rows), "class_id")
    expected = brute_force_clusters(rows)
    assert [class_id for _, class_id in expected[:9]] == [0, 0, 2, 3, 3, 5, 6, 6, 8]
    assert bag(near_duplicate_classes(docs_df).select("doc_id", "class_id")) == bag(
        expected
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert bag(deduplicated_df.select("doc_id", "text", "source")) == bag(
        {row for row, (doc_id, class_id) in zip(rows, expected) if doc_id == class_id}
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
