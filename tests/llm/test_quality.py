"""Tests comparing the quality rules with Python and SQL reference implementations."""

import re
from collections import Counter
from random import Random

import duckdb

from natalis.llm.jobs import quality_verdicts
from natalis.llm.quality import QualityRules, apply_quality_rules
from natalis.plans.plain_sql import plain_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import bag, collect_tuples

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_signals(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_signals_match_reference_on_random_and_edge_case_texts(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "\n", " \n", "#|", "𝐀\t", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    rows = [
        (n, text, "web") for n, text in enumerate([*texts, "go on " * 20_000])
    ] + EDGE_CASE_ROWS
    result_df = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows), "kept", "n_words", "line")
    )
    assert bag(result_df.select("doc_id", "key", "line", *SIGNALS)) == bag(
        (doc_id, "mine", "mine", *reference_signals(text or ""))
        for doc_id, text, _ in rows
    )
    assert result_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_removes_boilerplate_lines_per_host(spark, as_if_hot):
    menu = "Home  |  Page {} of 9"
    long_notice = generate_text(1, 40)
    rows = [
        (n, f"{menu.format(n)}\n{generate_text(10 + n, 30)}\n\n", None)
        for n in range(4)
    ]
    rows += [(4, f"{generate_text(14, 30)}\n {menu.format(77).upper()}\r", None)] * 2
    rows += [(5, f"{menu.format(5)}\n{generate_text(15, 30)}", "elsewhere")]
    rows += [
        (6 + n, f"{generate_text(20 + n, 38 + n)}\n{long_notice}", "shop")
        for n in range(4)
    ]
    rows += [(10 + n, generate_text(2, 30), "shop") for n in range(9)]
    result_df = apply_quality_rules(
        documents(spark, rows), rules=QualityRules(max_line_documents=3)
    )
    assert sorted(
        collect_tuples(
            result_df.select("doc_id", "clean_text", "n_removed_words", "kept")
        )
    ) == [
        *((n, f"{generate_text(10 + n, 30)}\n\n", 6, True) for n in range(4)),
        *[(4, generate_text(14, 30), 6, True)] * 2,
        (5, rows[6][1], 0, True),
        *((6 + n, generate_text(20 + n, 38 + n), 40, n >= 2) for n in range(4)),
        *((10 + n, generate_text(2, 30), 0, True) for n in range(9)),
    ]


def get_filter_results(spark, texts: list[str]) -> list[tuple]:
    """Return ``(n_removed_words, kept)`` per text, asserting Spark matches the reference SQL."""
    docs_df = documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        expected = connection.sql(plain_sql(quality_verdicts))
        actual = sorted(
            apply_quality_rules(docs_df).select(*expected.columns).collect()
        )
        assert list(map(tuple, actual)) == sorted(expected.fetchall())
    return [(row.n_removed_words, row.kept) for row in actual]


def test_line_frequency_threshold_is_independent_of_host_size(spark):
    texts = [f"{generate_text(n, 10)}\n{generate_text(5000, 60)}" for n in range(11)]
    texts += [
        f"{generate_text(n, 10)}\n{generate_text(5001, 60)}" for n in range(11, 21)
    ]
    texts += [generate_text(n, 20) for n in range(21, 2500)]
    assert get_filter_results(spark, texts) == [(60, False)] * 11 + [(0, True)] * 2489


def test_near_duplicates_count_once_and_host_footer_is_removed(spark):
    article = [generate_text(100 + n, 40) for n in range(5)]
    footer = "All rights reserved"
    variants = [
        [article[i] + f" {n}x" * (i == n % 5) for i in range(5)] for n in range(30)
    ]
    texts = [
        "\n".join([*lines, footer])
        for lines in variants + [[generate_text(n, 30)] for n in range(10)]
    ]
    assert get_filter_results(spark, texts) == [(3, True)] * 40


def test_combinations_of_shared_lines_are_not_near_duplicates(spark):
    shared_lines = [generate_text(n, 10) for n in range(8)]
    texts = ["\n".join(Random(n).sample(shared_lines, 3)) for n in range(100)]
    assert get_filter_results(spark, texts) == [(30, False)] * 100


def test_keeps_isolated_short_line_and_removes_consecutive_menu_lines(spark):
    texts = [
        f"{generate_text(n, 20)}\nit.\n{generate_text(50 + n, 20)}\nHome\n\nShop\nHelp"
        for n in range(11)
    ]
    assert get_filter_results(spark, texts) == [(3, True)] * 11


def test_handles_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
