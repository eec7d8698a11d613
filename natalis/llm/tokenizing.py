"""Batch-encode texts to token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from natalis.llm.batches import Words, lengths_to_offsets, concat_ranges
from natalis.sources.files import Location

# Each cached part takes about 150 bytes per Python worker.
MAX_REMEMBERED_PARTS = 160_000

_PUNCTUATION = ".,;:!?#$%&*"
_LETTERS = "".join(
    char for char in map(chr, [*range(128), *range(192, 256)]) if char.isalpha()
)
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
_PROBE = " It's  One,\ttwo\n\n3 ... Été!?\r\n(four)\x0b\x0cFIVE### "
_SEPARATOR = "~"
_PARTS_PER_CALL = 64

Ids = tuple[np.ndarray, np.ndarray]


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON definition from a local file or any URI that Spark can read."""
    return Location(
        spark, path if "://" in path else f"file:{os.path.abspath(path)}"
    ).read_text()


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens, padding or truncation.

    Some tokenizers ignore case and whitespace, and split punctuation from words. A text can then be
    encoded by *parts* (words and trailing punctuation), tokenizing and caching each distinct part
    once, which is several times faster. A probe string checks whether the tokenizer supports this.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._lengths = np.empty(0, np.int64)
        self._separator = self._encode_whole([_SEPARATOR])[0][-1:]
        probe_ids, _ = self._encode_by_parts(pa.array([_PROBE]))
        self._by_parts = np.array_equal(probe_ids, self._encode_whole([_PROBE])[0])

    def encode(self, texts: pa.Array) -> Ids:
        """Return the concatenated token ids and per-text token counts. Null is treated as empty."""
        if self._by_parts:
            return self._encode_by_parts(texts)
        return self._encode_whole(texts.fill_null("").to_pylist())

    def _encode_whole(self, texts: list[str]) -> Ids:
        # Encode one text per call so the library uses only the single core allocated to the task.
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return np.fromiter(chain(*ids), np.uint32), np.fromiter(map(len, ids), np.int64)

    def _encode_by_parts(self, texts: pa.Array) -> Ids:
        words = Words.split(texts)
        vocabulary = words.vocabulary
        is_plain = pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN)
        base_words = pc.if_else(
            is_plain,
            pc.utf8_lower(pc.ascii_rtrim(vocabulary, _PUNCTUATION)),
            vocabulary,
        )
        punctuation = pc.if_else(
            is_plain, pc.utf8_ltrim(vocabulary, _LETTERS), None
        ).fill_null("")
        parts = pa.concat_arrays([base_words, punctuation]).dictionary_encode()

        cache_indices = self._entries(parts.dictionary.to_numpy(zero_copy_only=False))
        interleaved_indices = cache_indices[
            parts.indices.to_numpy().reshape(2, -1).T.ravel()
        ]
        ids_per_word = _gather_ids(
            (self._ids, self._lengths), interleaved_indices, np.full(len(vocabulary), 2)
        )
        return _gather_ids(ids_per_word, words.codes, words.per_text())

    def _forget_rare(self) -> None:
        """Evict the newest cache entries, since frequent parts are likely to be seen early."""
        n_retained = MAX_REMEMBERED_PARTS // 2
        self._known = dict(islice(self._known.items(), n_retained))
        self._ids, self._lengths = (
            self._ids[: self._lengths[:n_retained].sum()],
            self._lengths[:n_retained],
        )

    def _entries(self, parts: np.ndarray) -> np.ndarray:
        """Return the cache index of each distinct part, encoding and caching any misses."""
        if len(self._known) > MAX_REMEMBERED_PARTS:
            self._forget_rare()
        indices = np.fromiter(
            map(self._known.get, parts, repeat(-1)), np.int64, len(parts)
        )
        new_parts = parts[indices < 0].tolist()
        new_indices = range(len(self._known), len(self._known) + len(new_parts))
        indices[indices < 0] = np.arange(new_indices.start, new_indices.stop)
        self._known.update(zip(new_parts, new_indices))
        encoded_batches = (
            self._encode_apart(new_parts[start : start + _PARTS_PER_CALL])
            for start in range(0, len(new_parts), _PARTS_PER_CALL)
        )
        self._ids, self._lengths = map(
            np.concatenate, zip((self._ids, self._lengths), *encoded_batches)
        )
        return indices

    def _encode_apart(self, parts: list[str]) -> Ids:
        """Encode separator-joined parts in one call, or individually if any contains that token."""
        ids, _ = self._encode_whole([f" {_SEPARATOR} ".join(parts)])
        sep_positions = np.flatnonzero(ids[:, None] == self._separator)
        if len(sep_positions) != len(parts) - 1:
            return self._encode_whole(parts)
        return (
            np.delete(ids, sep_positions),
            np.diff(sep_positions, prepend=-1, append=len(ids)) - 1,
        )


def _gather_ids(table: Ids, indices: np.ndarray, group_sizes: np.ndarray) -> Ids:
    """Concatenate the ids at ``indices`` in ``table`` and count tokens per consecutive group."""
    ids, lengths = table
    starts = lengths_to_offsets(lengths)[indices]
    lengths = lengths[indices]
    return ids[concat_ranges(starts, lengths)], np.diff(
        lengths_to_offsets(lengths)[lengths_to_offsets(group_sizes)]
    )
