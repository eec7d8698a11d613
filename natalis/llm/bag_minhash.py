"""BagMinHash signatures (Ertl, 2018) and exact intersection sizes for bags of word shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from natalis.llm.batches import (
    Words,
    run_start_mask,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

_MAX_POINTS_PER_ITERATION = 32
_COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Bags:
    """One multiset per text: ``elements[i]`` occurs ``weights[i]`` times in text ``rows[i]``."""

    rows: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    n_texts: int

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build bags of hashed shingles, each of ``shingle_size`` lowercased words.

        A text with fewer words yields a single shingle.
        """
        words = Words.split(texts)
        word_counts = words.per_text()
        offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
        word_hashes = np.zeros(offsets[-1], np.uint64)
        vocab_hashes = hash_strings(pc.utf8_lower(words.vocabulary))
        word_hashes[concat_ranges(offsets[:-1], word_counts)] = vocab_hashes[
            words.codes
        ]
        rolling_hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
        for shift in range(shingle_size):
            rolling_hashes *= 0x9E3779B97F4A7C15
            rolling_hashes += word_hashes[shift : shift + len(rolling_hashes)]

        shingle_counts = np.maximum(word_counts - shingle_size + 1, 1)
        shingles = rolling_hashes[concat_ranges(offsets[:-1], shingle_counts)]
        rows = np.repeat(np.arange(len(texts)), shingle_counts)
        for text_shingles in np.split(
            shingles, lengths_to_offsets(shingle_counts)[1:-1]
        ):
            text_shingles.sort()
        run_starts = np.flatnonzero(run_start_mask(shingles) | run_start_mask(rows))
        return cls(
            rows[run_starts],
            shingles[run_starts],
            np.diff(run_starts, append=len(rows)),
            len(texts),
        )

    def as_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand the bags into sets with one element per occurrence, preserving intersection sizes.

        Return the concatenated elements and the size of each set.
        """
        occurrence_ids = concat_ranges(np.zeros_like(self.weights), self.weights).view(
            np.uint64
        )
        sizes = np.bincount(self.rows, self.weights, self.n_texts).astype(np.int64)
        return np.repeat(self.elements, self.weights) + occurrence_ids, sizes

    def signatures(self, size: int) -> np.ndarray:
        """Compute a signature of ``size`` slots per bag.

        The probability that two bags match in a slot is their weighted Jaccard similarity.

        Each unit of an element's weight generates points from a Poisson process. Each point is
        assigned to a random slot, which keeps the minimum arrival time. To avoid iterating over
        units, the weight levels 1, 2, 3-4, 5-8 and so on each use one process at their combined
        rate. Random bits assign each point a level, and the point is accepted if that level doesn't
        exceed the weight. A process stops once its time exceeds every slot's minimum, which takes
        one point for most elements.
        """
        node_counts = np.frexp(self.weights - 1)[1].astype(np.int64) + 1
        depths = concat_ranges(np.zeros_like(node_counts), node_counts)
        rows = np.repeat(self.rows, node_counts)
        weights = np.repeat(self.weights, node_counts)
        seeds = splitmix64(
            np.repeat(self.elements, node_counts) ^ splitmix64(depths.view(np.uint64))
        )
        levels_below = (1 << depths) >> 1
        rates = np.maximum(levels_below, 1)
        residual_weights = weights - levels_below

        min_times = np.full(self.n_texts * size, np.inf)
        last_times, n_emitted = np.zeros(len(rows)), 0
        while len(rows):
            # All bags use the same step sizes, so identical processes accumulate identical times.
            n_points = min(max(n_emitted // 2, 1), _MAX_POINTS_PER_ITERATION)
            bits = np.stack([splitmix64(seeds, n_emitted + i) for i in range(n_points)])
            interarrivals = -np.log(((bits >> 11).view(np.int64) + 1) * 2.0**-53)
            times = last_times + np.cumsum(interarrivals, axis=0) / rates
            draws = (splitmix64(bits) >> 1).view(np.int64)
            slots = rows * size + ((draws >> 32) * size >> 31)
            accepted_times = np.where(
                draws & (rates - 1) < residual_weights, times, np.inf
            )
            np.minimum.at(min_times, slots.ravel(), accepted_times.ravel())

            active = np.flatnonzero(
                times[-1] < min_times.reshape(-1, size).max(axis=1)[rows]
            )
            rows, seeds, rates, residual_weights = (
                rows[active],
                seeds[active],
                rates[active],
                residual_weights[active],
            )
            last_times, n_emitted = times[-1][active], n_emitted + n_points
        return min_times.reshape(-1, size)


def band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each band."""
    values = signatures.view(np.uint64).reshape(len(signatures), n_bands, -1)
    return splitmix64(values).sum(axis=2, dtype=np.uint64).view(np.int64)


def overlaps(
    elements: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each set in ``left`` with every other set in ``right``.

    ``elements`` holds the concatenated sets, and ``left`` and ``right`` are boolean masks over the
    sets. The result is a product of incidence matrices, restricted to elements that occur on both
    sides and in more than one set.
    """
    order = np.argsort(elements)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_run_start = run_start_mask(elements[order])
    columns = np.cumsum(is_run_start) - 1
    in_both = (
        np.bincount(columns, left[set_ids]) * np.bincount(columns, right[set_ids]) > 0
    )
    is_shared = (in_both & (np.bincount(columns) > 1))[columns]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    intersection_sizes = np.zeros((left.sum(), right.sum()), np.int32)
    split_indices = np.flatnonzero(run_start_mask(columns // _COLUMNS_PER_PRODUCT))[1:]
    for chunk_set_ids, chunk_columns in zip(
        np.split(set_ids, split_indices), np.split(columns, split_indices)
    ):
        chunk_columns = chunk_columns % _COLUMNS_PER_PRODUCT
        incidence = np.zeros((len(sizes), chunk_columns.max(initial=0) + 1), np.float32)
        incidence[chunk_set_ids, chunk_columns] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int32)
    return intersection_sizes
