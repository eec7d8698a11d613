"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kołcz et al., 2004).

Very common terms are uninformative and very rare ones are mostly noise, so the *lexicon* contains
only terms within a range of inverse document frequency (IDF). A signature is the hash of a text's
sorted distinct terms in the lexicon, or in a random subset of it. An edit only affects signatures
whose subset contains a changed term.

- ``keys`` holds the signatures for the full lexicon and a few large subsets. Near duplicates share
  at least one key, so they can be found with an equi-join.
- ``fingerprint`` is the first key followed by short signatures of progressively smaller subsets.
  The number of matching signatures measures the similarity of two texts; see ``estimate_jaccard``.
  Its length is logarithmic in the number of terms.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode_outer,
    least,
    length,
    lit,
    log,
    md5,
    sequence,
    size,
    substring,
    unhex,
    when,
)
from xxhash import xxh3_64_intdigest

from natalis.llm.batches import (
    Words,
    to_list_array,
    run_start_mask,
    count_pairs,
    flatten_list_array,
    hash_strings,
    lengths_to_offsets,
    splitmix64,
    slice_by_bytes,
    small_batches,
)
from natalis.llm.frames import (
    join_results,
    let,
    checkpoint_and_cleanup,
    with_struct_fields,
)
from natalis.operators.grouping import aggregate
from natalis.operators.joins import skew_join

# Each sketch randomly partitions the lexicon into levels with 1/2, 1/4, 1/8, ... of the terms.
# A fingerprint stores their hashes level by level, up to the deepest non-empty level for the text.
NUM_SKETCHES = 12
MAX_BROADCAST_TERMS = 8_000_000

_KEY_DIGITS, _RUNG_DIGITS = 16, 4
_EMPTY_LEVEL = "0" * _RUNG_DIGITS
_RESULT_SCHEMA = "fingerprint string, keys array<long>"
_TERMS_PER_FLUSH = 4_000_000


@dataclass(frozen=True)
class IMatchSettings:
    """Settings for I-Match fingerprinting.

    The lexicon contains terms that occur in at least two documents and satisfy
    ``min_idf <= ln(document count / document frequency) <= max_idf``. Each of the ``subsets`` random
    subsets samples a fraction ``subset_share`` of it. A text with fewer than ``min_terms`` lexicon
    terms is fingerprinted on all its terms, to avoid false matches between unrelated short texts.
    """

    min_idf: float = math.log(8)
    max_idf: float = math.log(20_000)
    subsets: int = 4
    subset_share: float = 2 / 3
    min_terms: int = 5


def build_lexicon(
    docs: DataFrame, settings: IMatchSettings = IMatchSettings()
) -> DataFrame:
    """Return the ``term`` hashes within the IDF range, computed over the ``text`` of all rows."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            terms = np.sort(np.concatenate(buffer)).view(np.int64)
            run_starts = np.flatnonzero(run_start_mask(terms))
            buffer.clear()
            return pa.record_batch(
                {"term": terms[run_starts], "n": np.diff(run_starts, append=len(terms))}
            )

        buffer = []
        for batch in small_batches(batches):
            hashes, _, codes = _distinct_terms(batch["text"])
            buffer.append(hashes[codes])
            if sum(map(len, buffer)) >= _TERMS_PER_FLUSH:
                yield flush()
        if buffer:
            yield flush()

    counts_df = docs.select("text").mapInArrow(
        count_doc_frequencies, "term long, n long"
    )
    idf = log(lit(docs.count()) / col("documents"))
    in_lexicon = idf.between(settings.min_idf, settings.max_idf) & (
        col("documents") > 1
    )
    return checkpoint_and_cleanup(
        aggregate(counts_df, ["term"], "sum(n) AS documents")
        .filter(in_lexicon)
        .select("term")
    )


def add_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    text: str = "text",
    settings: IMatchSettings = IMatchSettings(),
) -> DataFrame:
    """Add ``fingerprint`` and ``keys`` columns computed from ``text``. No id column is required.

    Terms are lowercased words with surrounding punctuation stripped; their order and frequency are
    ignored. All texts without terms, including nulls, get the same fingerprint. A lexicon larger
    than ``MAX_BROADCAST_TERMS`` is joined instead of broadcast, with the same result.
    """
    if lexicon.count() > MAX_BROADCAST_TERMS:
        return _add_fingerprints_by_join(docs, lexicon, text, settings)
    terms = np.sort(lexicon.toArrow()["term"].to_numpy().view(np.uint64))
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(terms)

    def fingerprint_slice(texts: pa.Array) -> pa.Array:
        hashes, rows, codes = _distinct_terms(texts)
        in_lexicon = lexicon_bc.value.searchsorted(
            hashes, "right"
        ) > lexicon_bc.value.searchsorted(hashes)
        return _compute_fingerprints(
            hashes, in_lexicon, rows, codes, len(texts), settings
        )

    @arrow_udf(_RESULT_SCHEMA)
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [fingerprint_slice(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return with_struct_fields(docs, fingerprint_udf(text))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of the term sets that two fingerprints were computed from.

    A level is non-empty and matches if it contains a shared term and no differing terms. This holds
    for about ``log2(all terms / differing terms)`` levels per sketch, regardless of text length.
    """

    def estimate(pair: Column) -> Column:
        def level_matches(position: Column) -> Column:
            left_hash, right_hash = (
                substring(pair[side], position, _RUNG_DIGITS) for side in (0, 1)
            )
            return (
                (position > _KEY_DIGITS)
                & (left_hash == right_hash)
                & (left_hash != lit(_EMPTY_LEVEL.encode()))
            )

        min_length = least(length(pair[0]), length(pair[1]))
        positions = sequence(lit(1), min_length + 1, lit(_RUNG_DIGITS))
        return 1 - F.pow(0.5, size(F.filter(positions, level_matches)) / NUM_SKETCHES)

    fingerprint_pair = array(left.cast("binary"), right.cast("binary"))
    return when(left == right, 1.0).when(left != right, let(fingerprint_pair, estimate))


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct term hashes and distinct (text index, term index) pairs, both sorted."""
    terms = Words.split(texts).as_terms()
    hashes, ranks = np.unique(hash_strings(terms.vocabulary), return_inverse=True)
    rows, codes, _ = count_pairs(terms.rows, ranks[terms.codes])
    return hashes, rows, codes


def _compute_fingerprints(
    hashes: np.ndarray,
    in_lexicon: np.ndarray,
    rows: np.ndarray,
    codes: np.ndarray,
    n_texts: int,
    settings: IMatchSettings,
) -> pa.Array:
    """Compute fingerprints and keys from the output of ``_distinct_terms``.

    ``in_lexicon`` is a boolean mask over ``hashes``.
    """
    below_min_terms = np.bincount(rows, in_lexicon[codes], n_texts) < settings.min_terms
    is_included = in_lexicon[codes] | below_min_terms[rows]
    rows = rows[is_included]
    codes = codes[is_included]
    terms = hashes[codes]

    keys = np.empty((n_texts, settings.subsets + 1), np.uint64)
    for subset in range(settings.subsets + 1):
        fraction = settings.subset_share if subset else 1
        in_subset = (
            splitmix64(hashes, NUM_SKETCHES + subset) * 2.0**-64 <= fraction
        )[codes]
        term_bytes = terms[in_subset].tobytes()
        offsets = (
            8 * lengths_to_offsets(np.bincount(rows[in_subset], minlength=n_texts))
        ).tolist()
        keys[:, subset] = [
            xxh3_64_intdigest(term_bytes[start:end], subset)
            for start, end in zip(offsets, offsets[1:])
        ]
        # A subset with none of a text's terms is uninformative, so fall back to the first key.
        keys[:, subset] = np.where(np.diff(offsets) > 0, keys[:, subset], keys[:, 0])

    draws = (
        ((splitmix64(hashes, sketch) >> 12) + 0.5) * 2.0**-52
        for sketch in range(NUM_SKETCHES)
    )
    levels = np.stack([(-np.frexp(draw)[1]).astype(np.int8) for draw in draws])
    n_levels = int(levels.max(initial=0)) + 1
    # Summing hashes identifies a term set like a sorted list does, and covers all levels in one pass.
    sums = np.zeros((NUM_SKETCHES, n_texts * n_levels), np.uint64)
    for sketch in range(NUM_SKETCHES):
        np.add.at(sums[sketch], rows * n_levels + levels[sketch][codes], terms)
    sums = sums.T.reshape(n_texts, n_levels * NUM_SKETCHES)
    level_hashes = np.where(sums == 0, 0, splitmix64(sums) % 0xFFFF + 1).astype(">u2")
    ends = ((level_hashes > 0) * np.arange(1, n_levels * NUM_SKETCHES + 1)).max(axis=1)

    fingerprints = [
        f"{key:016x}{text_hashes[:end].tobytes().hex()}"
        for key, text_hashes, end in zip(keys[:, 0].tolist(), level_hashes, ends)
    ]
    key_lists = to_list_array(
        keys.view(np.int64).ravel(), np.full(n_texts, keys.shape[1])
    )
    return pa.StructArray.from_arrays(
        [pa.array(fingerprints), key_lists], ["fingerprint", "keys"]
    )


def _add_fingerprints_by_join(
    docs: DataFrame, lexicon: DataFrame, text: str, settings: IMatchSettings
) -> DataFrame:
    @arrow_udf("array<long>")
    def extract_terms_udf(texts: pa.Array) -> pa.Array:
        def extract_terms(chunk: pa.Array) -> pa.Array:
            hashes, rows, codes = _distinct_terms(chunk)
            return to_list_array(
                hashes[codes].view(np.int64), np.bincount(rows, minlength=len(chunk))
            )

        return pa.concat_arrays(
            [extract_terms(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    @arrow_udf(_RESULT_SCHEMA)
    def fingerprint_udf(terms: pa.Array, lexicon_terms: pa.Array) -> pa.Array:
        values, lengths = flatten_list_array(terms)
        hashes, codes = np.unique(values.view(np.uint64), return_inverse=True)
        rows, codes, _ = count_pairs(np.repeat(np.arange(len(terms)), lengths), codes)
        in_lexicon = np.isin(
            hashes, flatten_list_array(lexicon_terms)[0].view(np.uint64)
        )
        return _compute_fingerprints(
            hashes, in_lexicon, rows, codes, len(terms), settings
        )

    join_key = unhex(md5(coalesce(text, lit(""))))
    terms_df = docs.select(
        join_key.alias("key"), explode_outer(extract_terms_udf(text)).alias("term")
    ).distinct()
    lookup_df = lexicon.selectExpr("term", "term AS known")
    joined_df = skew_join(
        checkpoint_and_cleanup(terms_df), lookup_df, ["term"], "left", spread_by="key"
    )
    term_lists_df = aggregate(
        joined_df,
        ["key"],
        "collect_list(term) AS terms",
        "collect_list(known) AS known",
    )
    return join_results(
        docs,
        join_key,
        with_struct_fields(term_lists_df, fingerprint_udf("terms", "known")).drop(
            "terms", "known"
        ),
    )
