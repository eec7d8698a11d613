"""Shared executor-side helpers for processing Arrow batches of text as flat NumPy arrays."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
# Per-row overhead, which also bounds the size of slices with many very short texts.
_ROW_BYTES = 64
PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices with about ``size`` bytes of text each, without splitting any text."""
    row_bytes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    slice_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(row_bytes)[:-1] // size)
    ).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])


def small_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column``, which determines a task's memory usage."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], size):
            yield batch[row_slice]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, in their original order.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to the text at index ``rows[i]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        rows = np.repeat(np.arange(len(texts)), word_lists.value_lengths().to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), rows, len(texts)
        )._not_empty()

    def as_terms(self) -> "Words":
        """Normalise words by lowercasing them and stripping leading and trailing punctuation."""
        terms = pc.utf8_trim(
            pc.utf8_lower(self.vocabulary), PUNCTUATION
        ).dictionary_encode()
        codes = terms.indices.to_numpy()[self.codes]
        return Words(terms.dictionary, codes, self.rows, self.n_texts)._not_empty()

    def per_text(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.bincount(self.rows, minlength=self.n_texts)

    def _not_empty(self) -> "Words":
        empty_code = self.vocabulary.index("").as_py()
        if empty_code < 0:
            return self
        is_non_empty = self.codes != empty_code
        return Words(
            self.vocabulary,
            self.codes[is_non_empty],
            self.rows[is_non_empty],
            self.n_texts,
        )


def count_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, code) pairs in ascending order, with their counts."""
    pairs = np.sort(rows.astype(np.int64) << 32 | codes)
    run_starts = np.flatnonzero(run_start_mask(pairs))
    return (
        pairs[run_starts] >> 32,
        pairs[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(pairs)),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute 64-bit hashes that are deterministic across processes."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def splitmix64(seeds: np.ndarray, output_index: int = 0) -> np.ndarray:
    """Return the SplitMix64 output at ``output_index`` for each of the unsigned ``seeds``."""
    mixed = seeds + np.uint64((output_index + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an Arrow list array and the length of each list."""
    lengths = pc.list_value_length(lists).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(), lengths
