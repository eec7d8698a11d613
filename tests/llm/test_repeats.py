"""Test suffix sorting and exact substring deduplication against brute-force window counts."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from natalis.llm.repeats import remove_repeats
from natalis.llm.suffix_buckets import bucket_pointers
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import bag


def reference_results(rows: list[tuple], window: int) -> Counter:
    texts = [(text or "").encode() for _, text, _ in rows]
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (doc_id, tuple(zip(boundaries[::2], boundaries[1::2])), kept_bytes)
        )
    return bag(results)


def to_result_multiset(rows) -> Counter:
    return bag(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in rows
    )


@pytest.mark.parametrize("depth", [1, 5, 8, 9, 23, 200])
def test_buckets_rank_suffixes_by_prefix(depth):
    rng = Random(depth)
    text = b"".join(rng.choices([b"\0", b"\xff", b"ab" * 130, b"abc"], k=150))
    prefixes = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    ranks = {prefix: rank for rank, prefix in enumerate(sorted(set(prefixes)))}
    pointers = bucket_pointers(np.frombuffer(text, np.uint8), depth)[: len(prefixes)]
    assert np.unique(pointers, return_inverse=True)[1].tolist() == [
        ranks[p] for p in prefixes
    ]


def test_removes_duplicate_passages_and_handles_edge_cases(spark):
    passage = generate_text(1, 70)
    chars = "".join(Random(0).choices("abcdefgh", k=800))
    texts = [
        f"{generate_text(10 + n, 50)} {passage} {generate_text(20 + n, n)}"
        for n in range(4)
    ]
    texts += [
        f"1{chars[:199]}2",
        f"3{chars[:199]}4",
        f"é{chars[200:398]}é",
        f"©{chars[200:398]}è",
    ]
    texts += [
        chars[400:600],
        chars[400:500],
        chars[500:600],
        "short",
        "short",
        "ab" * 101,
    ]
    rows = [(n, text, "web") for n, text in enumerate(texts)] + EDGE_CASE_ROWS
    actual = remove_repeats(
        with_conflicting_columns(documents(spark, rows), "removed")
    ).collect()
    assert to_result_multiset(actual) == reference_results(rows, 200)
    assert {row.data for row in actual} == {"mine"}


def test_skewed_anchors_are_split_without_missing_duplicates(spark, as_if_hot):
    rng = Random(0)
    fragments = ["a", "b", "c", "common"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    rows = [(n, text, "web") for n, text in enumerate(texts)]
    actual = remove_repeats(documents(spark, rows), window=14, part_bytes=300).collect()
    assert to_result_multiset(actual) == reference_results(rows, 14)


@pytest.mark.parametrize("texts", [[], [None, "short"]])
def test_handles_input_without_full_windows(spark, texts):
    rows = [(n, text, None) for n, text in enumerate(texts)]
    assert to_result_multiset(
        remove_repeats(documents(spark, rows)).collect()
    ) == reference_results(rows, 200)
