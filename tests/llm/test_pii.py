"""Tests for PII detection against Python regexes, bootstrapping and redaction. PII is synthetic."""

import re
from random import Random

from pyspark.sql.functions import col

from natalis.llm.pii import BootstrapSettings, find_personal_data, redact_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import bag, frame, collect_tuples


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(text: str) -> bool:
    terms = (
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(extract_digits(text)[::-1])
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(terms) % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str) -> tuple:
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text if re.search("[0-9@]", text) else "")
        if is_valid(match[0])
    )


def identifier_confidences(pii_df) -> dict[str, float]:
    return {
        row.text[span.start : span.end]: round(span.confidence, 3)
        for row in pii_df.collect()
        for span in row.spans
        if span.kind == "identifier"
    }


def test_spans_match_reference_on_random_and_edge_case_texts(spark):
    rng = Random(0)
    fragments = [*"..  @@+-()_%aé𝐀\n0127", "255", "256", "0001"]
    fragments += ["b.c", "1.2.3.4", "4111 1111-1111 1111"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "+1 (555) 010-9999", "1 " * 20_000, "x@y" + ".z" * 20_000]
    rows = [(n, text, "web") for n, text in enumerate(texts, 1000)] + EDGE_CASE_ROWS
    rows += [(None, "me@example.org", None)] * 2 + [(None, "at 10.0.0.1", None)]
    result_rows = find_personal_data(
        with_conflicting_columns(documents(spark, rows), "spans", "kind")
    ).collect()
    assert {span.kind for row in result_rows for span in row.spans} >= set(
        REFERENCE_FORMATS
    )
    assert bag(
        (
            row.doc_id,
            row.kind,
            tuple(span[:3] for span in row.spans if span.kind != "identifier"),
        )
        for row in result_rows
    ) == bag((doc_id, "mine", reference_spans(text or "")) for doc_id, text, _ in rows)
    for row in result_rows:
        for identifier in (span for span in row.spans if span.kind == "identifier"):
            assert (
                sum(
                    identifier.start < span.end and span.start < identifier.end
                    for span in row.spans
                )
                == 1
            )


def test_confidence_propagates_from_seeds_through_selective_patterns(
    spark, as_if_large
):
    texts = [f"{generate_text(n, 9)} reach user{n}@example.org" for n in range(16)]
    texts += [f"{generate_text(20 + n, 9)} Reach: handle_{n}x" for n in range(3)]
    texts += [f"{generate_text(30 + n, 9)} login handle_{n}x" for n in range(3)] + [
        "login ZX-99812"
    ]
    texts += [f"{generate_text(40 + n, 9)} the user{n}@example.org" for n in range(16)]
    texts += ["the 20240101", "the end " * 200] + [f"order 55500{n}" for n in range(5)]
    docs_df = documents(spark, texts)
    settings = BootstrapSettings(iterations=2, min_confidence=0.45)
    assert identifier_confidences(find_personal_data(docs_df, bootstrap=settings)) == {
        **{f"handle_{n}x": 0.92 for n in range(3)},
        "ZX-99812": 0.48,
    }


def test_known_identifiers_are_seeds_and_duplicates_add_no_support(spark):
    texts = (
        [f"badge EMP-100{n}" for n in range(5)]
        + ["mail a@example.org"] * 9
        + ["mail Q-12345"]
    )
    seeds_df = frame(spark, {"value": "string"}, [(f"emp-100{n}",) for n in range(3)])
    pii_df = find_personal_data(
        documents(spark, texts), seeds_df, BootstrapSettings(iterations=1)
    )
    assert identifier_confidences(pii_df) == {
        f"EMP-100{n}": 1.0 if n < 3 else 0.5 for n in range(5)
    }


def test_redaction_handles_overlapping_spans_and_preserves_other_text(spark):
    padding = "𝐀é " * 400
    expected = {
        None: None,
        "nothing here": "nothing here",
        "a@example.org": "[EMAIL]",
        "from 10.0.0.1@example.org, 10.0.0.2.": "from [EMAIL], [IP].",
        f"{padding}+1 555 010 9999\n{padding}" * 3: f"{padding}[PHONE]\n{padding}" * 3,
    }
    pii_df = find_personal_data(documents(spark, expected))
    assert (
        dict(
            collect_tuples(
                pii_df.select("text", redact_spans(col("text"), col("spans")))
            )
        )
        == expected
    )


def test_handles_empty_input(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
