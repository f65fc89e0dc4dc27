"""Exact top-k inner product search using a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from wellpanel.llm import arrays

BLOCK_ROWS = 64

_INITIAL_BLOCKS = 4
_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Inverted index of sparse non-negative vectors, with each term's max weight per row block.

    Row ``i`` contains ``terms[offsets[i]:offsets[i + 1]]``, with term ids below ``n_terms``. Score
    upper bounds are tightest when similar rows are adjacent.
    """

    def __init__(
        self, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        rows = arrays.owners(offsets)
        self._n_blocks = -(-(len(offsets) - 1) // BLOCK_ROWS)
        cells = terms * self._n_blocks + rows // BLOCK_ROWS
        order = np.argsort(cells, kind="stable")
        self._slots = rows[order] % BLOCK_ROWS
        self._weights = weights[order]
        self._cell_bounds = arrays.lengths_to_offsets(
            np.bincount(cells, minlength=n_terms * self._n_blocks)
        )
        self._block_max = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._block_max.ravel(), cells, weights)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` rows that share a term with the query, and their scores.

        Ties are broken by row index. Blocks are scored in descending order of upper bound until no
        remaining block can reach the ``k``-th score.
        """
        upper_bounds = weights @ self._block_max[terms]
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        n_blocks = _INITIAL_BLOCKS
        while len(pending):
            blocks = pending[:n_blocks]
            pending = pending[n_blocks:]
            batch_scores = self._score(terms, weights, blocks)
            hits = np.flatnonzero(
                batch_scores >= scores[-1] if len(rows) == k else batch_scores
            )
            rows = np.append(
                rows, blocks[hits // BLOCK_ROWS] * BLOCK_ROWS + hits % BLOCK_ROWS
            )
            scores = np.append(scores, batch_scores[hits])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            n_blocks = 4 * n_blocks
            if len(rows) == k:
                pending = pending[
                    upper_bounds[pending] >= scores[-1] - _ROUNDING_TOLERANCE
                ]
        return rows, scores

    def _score(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Score the rows in ``blocks`` using the postings for the query terms."""
        cells = (terms[:, None] * self._n_blocks + blocks).ravel()
        starts = self._cell_bounds[cells]
        lengths = self._cell_bounds[cells + 1] - starts
        term_idx, block_idx = np.divmod(
            np.repeat(np.arange(len(cells)), lengths), len(blocks)
        )
        postings = arrays.concat_ranges(starts, lengths)
        slots = block_idx * BLOCK_ROWS + self._slots[postings]
        return np.bincount(slots, weights[term_idx] * self._weights[postings])
