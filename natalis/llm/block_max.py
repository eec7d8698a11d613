"""Exact nearest neighbour search over sparse unit vectors, using a block-max inverted index.

All posting lists are split into blocks at the same vector ids, and each block stores its maximum
weight (Ding and Suel, 2011). This gives an upper bound on the cosine similarity between a query and
any vector in a block. Blocks are scored in descending order of their bounds, and pruned once their
bound falls below the current k-th best score.
"""

from typing import NamedTuple

import numpy as np

from natalis.llm.batches import run_start_mask, concat_ranges

BLOCK_SIZE = 64
_INITIAL_BLOCKS = 4
_DECIMALS = 9


class CsrMatrix(NamedTuple):
    """A compressed sparse row (CSR) matrix. A row's entries start at offset ``firsts[row]``."""

    firsts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]


class BlockMaxIndex(NamedTuple):
    """An inverted index with per-block maximum weights.

    ``vectors`` and ``weights`` hold the postings, sorted by term and vector id. ``maxima`` holds the
    maximum weight of each non-empty (term, block) cell, whose postings start at ``starts[cell]``.
    """

    vectors: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    maxima: CsrMatrix

    @classmethod
    def build(
        cls,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
    ) -> "BlockMaxIndex":
        """Build an index from entries with positive weights.

        Bounds are tightest when similar vectors have nearby ids.
        """
        n_blocks = int(vector_ids.max(initial=0)) // BLOCK_SIZE + 1
        order = np.lexsort([vector_ids, terms])
        vector_ids = vector_ids[order].astype(np.int32)
        terms = terms[order]
        weights = weights[order]
        starts = np.flatnonzero(
            run_start_mask(terms) | run_start_mask(vector_ids // BLOCK_SIZE)
        )
        maxima = CsrMatrix(
            np.searchsorted(terms[starts], np.arange(n_terms + 1)),
            vector_ids[starts] // BLOCK_SIZE,
            np.maximum.reduceat(weights, starts),
            (n_terms, n_blocks),
        )
        return cls(vector_ids, weights, np.append(starts, len(vector_ids)), maxima)

    def plain(self) -> tuple:
        """Convert the index to plain tuples of arrays and numbers. Use ``of`` to rebuild it."""
        return self.vectors, self.weights, self.starts, tuple(self.maxima)

    @classmethod
    def of(
        cls,
        vector_ids: np.ndarray,
        weights: np.ndarray,
        starts: np.ndarray,
        maxima: tuple,
    ) -> "BlockMaxIndex":
        return cls(vector_ids, weights, starts, CsrMatrix(*maxima))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of up to ``k`` nearest vectors.

        Only positive scores are returned, rounded to nine decimals. Ties are broken by lowest id.
        """
        row_offsets, blocks, maxima, (_, n_blocks) = self.maxima
        lengths = row_offsets[terms + 1] - row_offsets[terms]
        cells = concat_ranges(row_offsets[terms], lengths)
        weights = np.repeat(weights, lengths)
        upper_bounds = np.bincount(blocks[cells], weights * maxima[cells], n_blocks)
        upper_bounds = np.round(upper_bounds + 1e-12, _DECIMALS)
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        ids, scores = np.empty(0, np.int64), np.empty(0)
        step = _INITIAL_BLOCKS
        while len(pending):
            new_ids, new_scores = self._score(pending[:step], cells, weights)
            is_candidate = new_scores >= (scores[-1] if len(ids) == k else 0)
            ids = np.append(ids, new_ids[is_candidate])
            scores = np.append(scores, new_scores[is_candidate])
            top_k = np.lexsort([ids, -scores])[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            pending = pending[step:]
            step = 4 * step
            if len(ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return ids, scores

    def _score(
        self, blocks: np.ndarray, cells: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the vectors in ``blocks`` with a nonzero score.

        ``cells`` indexes the query terms' entries in ``maxima``; ``weights`` are their query weights.
        """
        position_by_block = np.full(self.maxima.shape[1], -1)
        position_by_block[blocks] = np.arange(len(blocks))
        block_positions = position_by_block[self.maxima.columns[cells]]
        in_blocks = block_positions >= 0
        cells = cells[in_blocks]
        weights = weights[in_blocks]
        block_positions = block_positions[in_blocks]
        lengths = self.starts[cells + 1] - self.starts[cells]
        postings = concat_ranges(self.starts[cells], lengths)
        score_indices = (
            np.repeat(block_positions, lengths) * BLOCK_SIZE
            + self.vectors[postings] % BLOCK_SIZE
        )
        products = np.repeat(weights, lengths) * self.weights[postings]
        scores = np.bincount(score_indices, products).round(_DECIMALS)
        hits = np.flatnonzero(scores)
        return blocks[hits // BLOCK_SIZE] * BLOCK_SIZE + hits % BLOCK_SIZE, scores[hits]
