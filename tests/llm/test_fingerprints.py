"""Tests for fingerprint stability and the accuracy of Jaccard similarity estimates."""

import math
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from natalis.llm import fingerprints
from natalis.llm.fingerprints import (
    IMatchSettings,
    add_fingerprints,
    build_lexicon,
    estimate_jaccard,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import bag, frame

CORPUS = [f"the {generate_text(n, 300)}" for n in range(200)]
DOCUMENT_FREQUENCIES = Counter(word for text in CORPUS for word in set(text.split()))
LEXICON = {
    word
    for word, doc_freq in DOCUMENT_FREQUENCIES.items()
    if 2 <= doc_freq <= len(CORPUS) / 8
}


def collect_fingerprints(spark, texts: list) -> list:
    lexicon = build_lexicon(documents(spark, CORPUS))
    return (
        add_fingerprints(documents(spark, texts), lexicon).orderBy("doc_id").collect()
    )


def test_lexicon_filters_terms_by_document_frequency(spark):
    docs_df = documents(spark, CORPUS).repartition(3)
    assert build_lexicon(docs_df).count() == len(LEXICON)
    narrow_settings = IMatchSettings(
        min_idf=math.log(200 / 9.5), max_idf=math.log(200 / 3.5)
    )
    assert build_lexicon(docs_df, narrow_settings).count() == sum(
        4 <= doc_freq <= 9 for doc_freq in DOCUMENT_FREQUENCIES.values()
    )


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark):
    words = CORPUS[0].split()
    equivalent_text = "The unheard-of " + ", ".join(words[::-1] * 2).upper() + "!"
    extended_texts = [
        f"{CORPUS[0]} {word}" for word in sorted(LEXICON - set(words))[:60]
    ]
    original, equivalent, unrelated, *near_duplicates = collect_fingerprints(
        spark, [CORPUS[0], equivalent_text, CORPUS[1], *extended_texts]
    )
    assert (equivalent.fingerprint, equivalent["keys"]) == (
        original.fingerprint,
        original["keys"],
    )
    assert not set(unrelated["keys"]) & set(original["keys"])
    assert all(row.fingerprint != original.fingerprint for row in near_duplicates)
    assert (
        40
        <= sum(
            bool(set(row["keys"]) & set(original["keys"])) for row in near_duplicates
        )
        < 60
    )


def test_jaccard_estimate_approximates_exact_similarity(spark):
    pairs = [
        (
            CORPUS[n],
            " ".join(CORPUS[n].split()[: 3 * n] + CORPUS[n + 1].split()[3 * n :]),
        )
        for n in range(102)
    ]
    doc_fingerprints = [
        row.fingerprint
        for row in collect_fingerprints(
            spark, [text for pair in pairs for text in pair]
        )
    ]
    pairs_df = frame(
        spark,
        {"a": "string", "b": "string"},
        zip(doc_fingerprints[::2], doc_fingerprints[1::2]),
    )
    estimated = np.array(
        pairs_df.select(estimate_jaccard(col("a"), col("b"))).collect()
    ).ravel()
    term_sets = [[set(text.split()) & LEXICON for text in pair] for pair in pairs]
    exact = np.array([len(a & b) / len(a | b) for a, b in term_sets])
    assert np.abs(estimated - exact).mean() < 0.08 and estimated[-1] == 1


def test_jaccard_estimate_is_accurate_for_large_term_sets(spark):
    cases = [(20_000, 4_000), (30_000, 6_000), (100_000, 5_000), (30_000, 30_000)]
    texts = [
        " ".join(f"w{n}" for n in range(start, start + size))
        for size, shift in cases
        for start in (0, shift)
    ]
    lexicon = build_lexicon(documents(spark, texts * 2), IMatchSettings(min_idf=0))
    assert lexicon.count() == 105_000
    fingerprints_df = add_fingerprints(documents(spark, texts), lexicon).select(
        "doc_id", "fingerprint"
    )
    doc_fingerprints = [
        fingerprint for _, fingerprint in sorted(fingerprints_df.collect())
    ]
    pairs_df = frame(
        spark,
        {"a": "string", "b": "string"},
        zip(doc_fingerprints[::2], doc_fingerprints[1::2]),
    )
    estimated = np.array(
        pairs_df.select(estimate_jaccard(col("a"), col("b"))).collect()
    ).ravel()
    exact = np.array([(size - shift) / (size + shift) for size, shift in cases])
    assert np.abs(estimated - exact).max() < 0.15, estimated


def test_broadcast_and_join_paths_match_on_edge_cases(spark, monkeypatch):
    texts = [*CORPUS[:50], "rare one", "rare two", "..."]
    rows = [(n, text, "web") for n, text in enumerate(texts)]
    docs_df = with_conflicting_columns(
        documents(spark, rows + EDGE_CASE_ROWS), "fingerprint", "terms"
    )
    lexicon = build_lexicon(docs_df)

    def collect_results():
        result_rows = add_fingerprints(docs_df, lexicon).collect()
        return [
            (row.doc_id, row.fingerprint, tuple(row["keys"]), row.terms)
            for row in result_rows
        ]

    broadcast_results = collect_results()
    fingerprint_by_id = {
        doc_id: fingerprint for doc_id, fingerprint, *_ in broadcast_results
    }
    assert (
        len(broadcast_results) == len(rows + EDGE_CASE_ROWS)
        and fingerprint_by_id[50] != fingerprint_by_id[51]
    )
    assert (
        fingerprint_by_id[52]
        == fingerprint_by_id[900]
        == fingerprint_by_id[901]
        == fingerprint_by_id[902]
    )
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", 0)
    assert bag(collect_results()) == bag(broadcast_results)


def test_handles_input_without_terms(spark):
    for texts in ([], [None]):
        docs_df = documents(spark, texts)
        assert len(add_fingerprints(docs_df, build_lexicon(docs_df)).collect()) == len(
            texts
        )
