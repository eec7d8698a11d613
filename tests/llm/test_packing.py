"""Tests comparing bin-packing bounds with brute force, and sequences with tokenizer output."""

import os
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from natalis.llm import packing, tokenizing
from natalis.llm.jobs import default_tokenizer
from natalis.llm.packing import (
    PackSettings,
    best_fit,
    lower_bound,
    pack_documents,
    place,
    assemble_sequences,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import bag, frame


def optimal_bin_count(lengths: list[int], capacity: int, bin_loads: tuple = ()) -> int:
    if not lengths:
        return len(bin_loads)
    candidates = {
        tuple(sorted([*bin_loads[:n], load + lengths[0], *bin_loads[n + 1 :]]))
        for n, load in enumerate([*bin_loads, 0])
        if load + lengths[0] <= capacity
    }
    return min(
        optimal_bin_count(lengths[1:], capacity, candidate) for candidate in candidates
    )


def assert_contiguous(placements_pdf, capacity: int) -> None:
    placements_pdf = placements_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = placements_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - placements_pdf.length == placements_pdf.offset
    ).all() and end_offsets.max() <= capacity


def test_lower_bound_never_exceeds_optimum_and_is_usually_tight():
    rng, num_tight = Random(0), 0
    for _ in range(400):
        capacity = rng.randint(2, 30)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 8))]
        bound = lower_bound(np.array(lengths), capacity)
        optimum = optimal_bin_count(lengths, capacity)
        assert -(-sum(lengths) // capacity) <= bound <= optimum
        num_tight += bound == optimum
    assert num_tight >= 390
    assert lower_bound(np.array([34] * 9), 100) == 5


def test_best_fit_selects_fullest_bin():
    assert best_fit([7, 6, 5, 4, 3, 2, 2], 10) == (
        [0, 1, 2, 1, 0, 2, 2],
        [0, 0, 0, 6, 7, 5, 7],
    )


def test_exchanges_between_partitions_reduce_sequence_count(spark):
    rng = Random(1)
    rows = [(n, rng.randint(20, 45)) for n in range(1600)]
    pieces_df = frame(spark, {"piece_id": "bigint", "length": "bigint"}, rows)
    baseline_pdf, exchanged_pdf = (
        place(
            pieces_df, PackSettings(100, partition_pieces=100, exchanges=n)
        ).toPandas()
        for n in (0, 3)
    )
    assert sorted(zip(exchanged_pdf.piece_id, exchanged_pdf.length)) == rows
    assert_contiguous(exchanged_pdf, 100)
    assert exchanged_pdf.sequence_id.nunique() < baseline_pdf.sequence_id.nunique()
    for _, partition_pdf in exchanged_pdf.groupby("part"):
        bound = lower_bound(partition_pdf.length.to_numpy(), 100)
        assert set(zip(partition_pdf.bound, partition_pdf.gap)) == {
            (bound, partition_pdf.sequence_id.nunique() - bound)
        }


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer_output(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_PARTS", 500)
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
    rng = Random(0)
    fragments = [*"   \n\t\x1c\x85\u00a0\u0301\u030c.,!#~'s1JİßΣÿÉªµ×𝐀中"]
    fragments += ["The", "'ll", "<|endoftext|>"]
    encoder = tokenizing.TextEncoder(tokenizer.to_str())
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        token_ids, counts = encoder.encode(pa.array(texts))
        assert [
            doc_tokens.tolist()
            for doc_tokens in np.split(token_ids, counts.cumsum()[:-1])
        ] == expected


def test_sequences_contain_each_token_exactly_once(spark):
    rows = [
        (n, generate_text(n, n * 37 % 900), "web") for n in range(80)
    ] + EDGE_CASE_ROWS
    rows += [(100 + n, "a " * n, "web") for n in (2046, 2047, 2048, 4095)]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = []
    for doc_id, text, _ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                    piece_tokens.tobytes(),
                )
            )

    pieces_df = pack_documents(
        with_conflicting_columns(documents(spark, rows), "ids"), default_tokenizer()
    )
    actual_df = pieces_df.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "ids"
    )
    assert bag(actual_df) == bag(expected)
    assert_contiguous(pieces_df.drop("ids").toPandas(), 2048)
    assert bag(
        (doc_id, bytes(row.ids[4 * (end - length) : 4 * end]))
        for row in assemble_sequences(pieces_df).collect()
        for doc_id, length, end in zip(row.doc_ids, row.lengths, np.cumsum(row.lengths))
    ) == bag((piece[0], piece[-1]) for piece in expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_tokens(spark, texts):
    pieces_df = pack_documents(documents(spark, texts), default_tokenizer())
    assert bag(pieces_df.select("length", "offset")) == bag(
        (1, n) for n in range(len(texts))
    )


def test_long_texts_are_tokenized_in_small_batches(spark, monkeypatch):
    original_small_batches = packing.small_batches

    def check_batch_sizes(batches, **kwargs):
        for batch in batches:
            assert batch.nbytes < 2 << 20
            yield from original_small_batches([batch], **kwargs)

    monkeypatch.setattr(packing, "small_batches", check_batch_sizes)
    docs_df = spark.range(0, 100, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 12000) AS text"
    )
    assert (
        pack_documents(docs_df, default_tokenizer()).where("piece = 0").count() == 100
    )


def test_encoder_cache_is_bounded_for_large_vocabulary(spark):
    tokenizer_json = tokenizing.read_tokenizer(spark, default_tokenizer())
    encoder = tokenizing.TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for start in range(0, 240_000, 20_000):
        text = " ".join(map(str, [*range(50), *range(start, start + 20_000)]))
        token_ids, _ = encoder.encode(pa.array([text]))
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )
        assert len(encoder._known) < 200_000
