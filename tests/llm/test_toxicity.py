"""Test the index against dense dot products, and scoring on held-out text with synthetic insults."""

from random import Random

import numpy as np
import pytest

from natalis.llm.block_max import BlockMaxIndex
from natalis.llm.toxicity import ToxicitySettings, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import bag, frame

LABELS = {"doc_id": "bigint", "toxic": "int"}


def text_of(number: int) -> str:
    """Generate a text; every fifth gets one insult per 40 words, most with varying suffixes."""
    rng = Random(number)
    words = generate_text(number, 40 + number % 200).split()
    for _ in range(len(words) // 40 * (number % 5 == 0)):
        insult = rng.choice(["Zonk!", "blarg" + words[0], "snerk" + rng.choice(words)])
        words.insert(rng.randrange(1, len(words)), insult)
    return " ".join(words)


def test_index_finds_exact_neighbours_and_prunes_most_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (5000, 300)) * (rng.random((5000, 300)) < 0.005)
    dense = dense[dense.any(axis=1)]
    dense = (dense / np.linalg.norm(dense, axis=1, keepdims=True))[
        np.argsort(dense.argmax(axis=1))
    ]
    index = BlockMaxIndex.build(*np.nonzero(dense), dense[dense > 0], 300)
    scored_blocks, score_fn = [], BlockMaxIndex._score
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score",
        lambda *args: scored_blocks.extend(args[1]) or score_fn(*args),
    )
    for query in dense[::20]:
        cosines = (dense @ query).round(9)
        expected = np.argsort(-cosines, kind="stable")[:5]
        actual, actual_cosines = index.nearest(
            np.flatnonzero(query), query[query > 0], 5
        )
        assert list(actual) == list(expected) and list(actual_cosines) == list(
            cosines[expected]
        )
    assert len(scored_blocks) < 0.3 * len(dense[::20]) * index.maxima.shape[1]


def test_held_out_texts_get_calibrated_scores_and_evidence(spark):
    docs = documents(spark, map(text_of, range(1000)))
    # 5% of clean examples are mislabelled as toxic, so clean texts should score about 0.05.
    labels = frame(
        spark, LABELS, [(n, int(n % 5 == 0 or n % 25 == 1)) for n in range(700)]
    )
    scored_rows = score_toxicity(
        docs.filter("doc_id >= 700"), fit_toxicity(docs, labels)
    ).collect()
    toxic = [row for row in scored_rows if row.doc_id % 5 == 0]
    clean = [row for row in scored_rows if row.doc_id % 5]
    assert (
        min(row.score for row in toxic) > 0.8 and max(row.score for row in clean) < 0.5
    )
    assert np.mean([row.score for row in clean]) == pytest.approx(0.05, abs=0.015)
    for row in toxic:
        assert {term[:4] for term in row.terms} <= {"zonk", "blar", "sner"}
        assert [example.doc_id % 5 for example in row.evidence] == [0, 0, 0]


def test_feature_selection_ignores_weak_correlations_and_near_duplicates(spark):
    texts = [f"{n} zonk" + " so" * (n % 10 < 8) for n in range(1000)]
    texts += [f"{n}" + " so" * (n % 10 < 5) for n in range(2000)]
    texts += [f"{generate_text(0, 100)} zonk {n}" for n in range(1500)]
    labels = frame(
        spark, LABELS, [(n, int("zonk" in text)) for n, text in enumerate(texts)]
    )
    model = fit_toxicity(documents(spark, texts), labels)
    assert model.vocabulary == ["zonk*", "zon*", "zonk"]


def test_uses_all_predictive_terms_regardless_of_vocabulary_size(spark):
    insults = [
        "".join(Random(n).choices("bcdfghjklmnpqrstvwxz", k=9)) for n in range(300)
    ]
    # The first 200 insults have one extra example, so all their variants outrank the rest.
    texts = [f"{n} {insults[n % 300]}" for n in range(2600)] + [
        f"{n} fine" for n in range(7000)
    ]
    labels = frame(spark, LABELS, [(n, int(n < 2600)) for n in range(len(texts))])
    model = fit_toxicity(documents(spark, texts), labels)
    held_out_docs = documents(spark, [f"so {word}" for word in ["fine", *insults]])
    scores = dict(
        score_toxicity(held_out_docs, model).select("doc_id", "score").collect()
    )
    assert scores.pop(0) < 0.5 < min(scores.values())


def test_handles_edge_case_rows_and_labels_within_max_examples(spark):
    rows = (
        [(n, text_of(n), "web") for n in range(300)]
        + EDGE_CASE_ROWS
        + [(999, text_of(0), None)]
    )
    docs = with_conflicting_columns(documents(spark, rows), "score", "toxic")
    labels = [(n, int(n % 5 == 0)) for n in range(300)] * 2
    labels += [(0, 0), (None, 1), (1, None), (900, 0), (904, 0), (12345, 1)]
    model = fit_toxicity(
        docs, frame(spark, LABELS, labels), ToxicitySettings(max_examples=250)
    )
    assert 240 < model.examples[:, 1].sum() <= 250
    actual = score_toxicity(docs, model).collect()
    scores = {row.doc_id: row.score for row in actual}
    assert bag((row.doc_id, row.toxic) for row in actual) == bag(
        (row[0], "mine") for row in rows
    )
    assert (
        scores[999] == scores[0] > 0.5 > scores[900] == scores[901] == scores[908] > 0
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0, 0), ([(0, 0)], 0, 0.4), ([(0, 1)], 0.6, 1)]
)
def test_handles_insufficient_labels(spark, labels, low, high):
    docs = documents(spark, ["one text", None])
    model = fit_toxicity(docs, frame(spark, LABELS, labels))
    assert all(
        low <= row.score <= high for row in score_toxicity(docs, model).collect()
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        score_toxicity(
            docs, fit_toxicity(docs, frame(spark, LABELS, [(1, 1)]))
        ).collect()
        == []
    )
