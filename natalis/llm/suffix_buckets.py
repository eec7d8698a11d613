"""Fixed-depth suffix sorting for partitions of a few megabytes, and minimizer-based segmentation
that sends identical windows to the same partition."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from natalis.llm.batches import run_start_mask, lengths_to_offsets, concat_ranges

_PACKED_GRAM = 8
_STRIDE_BITS = 17
_STRIDE = 1 << _STRIDE_BITS - 1
MAX_WINDOW = _STRIDE


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return a bucket id for each suffix, increasing in suffix array order. Suffixes of at least
    ``depth`` bytes share an id if and only if their first ``depth`` bytes match.

    Uses bucket-pointer refinement (Schürmann and Stoye, 2007). Suffixes are bucketed by their
    first bytes. A bucket with a common prefix of ``prefix_len`` bytes is then sorted by the bucket
    pointers of the suffixes at that offset. The pointers reflect all earlier refinement, so bytes
    are never compared again, and singleton buckets are skipped.
    """
    size = len(data)
    prefix_len = min(_PACKED_GRAM, depth)
    padded = np.concatenate([data, np.zeros(_PACKED_GRAM, np.uint8)])
    keys = np.ndarray(size, ">u8", padded, strides=1) >> 8 * (_PACKED_GRAM - prefix_len)
    pointers = np.zeros(size + depth, np.int64)
    suffixes, ranks = np.arange(size), np.arange(size)
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_bucket_start = run_start_mask(keys[order])
        buckets = np.maximum.accumulate(np.where(is_bucket_start, ranks, 0))
        pointers[suffixes] = buckets
        if prefix_len == depth:
            break
        is_tied = ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        suffixes = suffixes[is_tied]
        ranks = ranks[is_tied]
        offset = min(prefix_len, depth - prefix_len)
        keys = buckets[is_tied] << 32 | pointers[suffixes + offset]
        prefix_len += offset
    return pointers[:size]


def repeated_windows(
    texts: list[bytes], copies: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of windows that occur more than once, counting each text ``copies`` times.

    Returns each run's text index, start offset and window count.
    """
    lengths = np.fromiter(map(len, texts), np.int64)
    text_offsets = lengths_to_offsets(lengths)[:-1]
    window_counts = np.maximum(lengths - window + 1, 0)
    text_ids = np.repeat(np.arange(len(texts)), window_counts)
    starts = concat_ranges(text_offsets, window_counts)
    buckets = bucket_pointers(np.frombuffer(b"".join(texts), np.uint8), window)[starts]
    is_repeated = np.bincount(buckets, copies[text_ids])[buckets] > 1
    text_ids = text_ids[is_repeated]
    starts = starts[is_repeated]
    run_starts = np.flatnonzero(
        run_start_mask(starts - np.arange(len(starts))) | run_start_mask(text_ids)
    )
    text_ids = text_ids[run_starts]
    return (
        text_ids,
        starts[run_starts] - text_offsets[text_ids],
        np.diff(run_starts, append=len(starts)),
    )


class Segments(NamedTuple):
    """Runs of consecutive windows with the same anchor, given by text index, start offset and
    window count. ``recurring`` is true if the anchor occurs at multiple positions in the run.
    """

    texts: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    recurring: np.ndarray


def split_into_segments(
    texts: list[bytes], window: int, gram_size: int
) -> Iterator[Segments]:
    """Assign each window to one segment. A window's anchor is its minimizer, the smallest hash of
    its n-grams of ``gram_size`` bytes, so identical windows share an anchor at any position.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
    split_points = np.concatenate([text_offsets, text_offsets - window + 1])
    for base in range(0, len(data) - window + 1, _STRIDE):
        hashes = _gram_hashes(data[base : base + _STRIDE + window - 1], gram_size)
        packed_keys = hashes >> _STRIDE_BITS << _STRIDE_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        min_keys = _sliding_minimum(packed_keys, window - gram_size + 1)
        anchor_positions = (min_keys & (1 << _STRIDE_BITS) - 1).view(np.int64)
        anchors = hashes[anchor_positions]
        is_run_start = run_start_mask(anchors) | (gram_size == window)
        is_run_start[
            split_points[
                (split_points >= base) & (split_points < base + len(is_run_start))
            ]
            - base
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        window_counts = np.diff(run_starts, append=len(is_run_start))
        text_ids = np.searchsorted(text_offsets, base + run_starts, "right") - 1
        in_bounds = base + run_starts + window <= text_offsets[text_ids + 1]
        run_starts = run_starts[in_bounds]
        window_counts = window_counts[in_bounds]
        text_ids = text_ids[in_bounds]
        recurring = (
            anchor_positions[run_starts]
            != anchor_positions[run_starts + window_counts - 1]
        )
        starts = base + run_starts - text_offsets[text_ids]
        yield Segments(
            text_ids,
            starts,
            window_counts,
            anchors[run_starts].view(np.int64),
            recurring,
        )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``width`` elements by repeated doubling."""
    current_width = 1
    while current_width < width:
        yield min(current_width, width - current_width)
        current_width = min(2 * current_width, width)


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    hashes = (data.astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    for step in _doubling_steps(gram_size):
        mixed = hashes[:-step] >> 29
        mixed ^= hashes[:-step]
        mixed += hashes[step:]
        mixed *= 0xBF58476D1CE4E5B9
        hashes = mixed
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values
