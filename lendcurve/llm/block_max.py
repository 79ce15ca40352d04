"""Exact top-k search by dot product in a block-max inverted index.

Indexed vectors are partitioned into blocks by id. Alongside its postings, each term stores its
maximum weight per block. These maxima give an upper bound on any score in a block, so blocks are
scored in descending order of that bound until none can improve the result (Mallia et al., 2024).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK_VECTORS = 128
# Compare scores at this precision so that floating-point summation order cannot break a tie.
DECIMALS = 12


class BlockMaxIndex(NamedTuple):
    """Postings sorted by term and vector id. A *run* is the postings of one term in one block."""

    vectors: np.ndarray
    weights: np.ndarray
    first_run: np.ndarray
    run_start: np.ndarray
    run_block: np.ndarray
    run_max: np.ndarray

    @classmethod
    def build(
        cls,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
    ) -> BlockMaxIndex:
        """Index the positive entries of a sparse matrix, given as three parallel arrays."""
        order = np.lexsort((vector_ids, terms))
        vector_ids = vector_ids[order]
        terms = terms[order]
        weights = weights[order]
        block_ids = vector_ids // BLOCK_VECTORS
        starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(block_ids, prepend=-1)
        )
        return cls(
            vector_ids,
            weights,
            first_run=np.searchsorted(terms[starts], np.arange(n_terms + 1)),
            run_start=np.append(starts, len(vector_ids)),
            run_block=block_ids[starts],
            run_max=np.maximum.reduceat(weights, starts),
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int, skip: int = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors that share a term with the query.

        The vector with id ``skip`` is excluded. Ties are broken by lowest id.
        """
        runs, counts = _expand_ranges(self.first_run[terms], self.first_run[terms + 1])
        query_weights = np.repeat(weights, counts)
        block_ids = self.run_block[runs]
        bounds = np.bincount(block_ids, query_weights * self.run_max[runs]).round(
            DECIMALS
        )
        pending = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]
        top_ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = 2
        while len(pending):
            in_batch = np.zeros(len(bounds), bool)
            in_batch[pending[:batch_size]] = True
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            mask = in_batch[block_ids]
            candidate_ids, candidate_scores = self._score(
                runs[mask], query_weights[mask]
            )
            top_ids = np.append(top_ids, candidate_ids[candidate_ids != skip])
            scores = np.append(scores, candidate_scores[candidate_ids != skip])
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids, scores = top_ids[top_k], scores[top_k]
            if len(top_ids) == k:
                wins_tie = (bounds[pending] == scores[-1]) & (
                    pending * BLOCK_VECTORS < top_ids[-1]
                )
                pending = pending[(bounds[pending] > scores[-1]) | wins_tie]
        return top_ids, scores

    def _score(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings, counts = _expand_ranges(
            self.run_start[runs], self.run_start[runs + 1]
        )
        vector_ids, inverse = np.unique(self.vectors[postings], return_inverse=True)
        products = self.weights[postings] * np.repeat(query_weights, counts)
        return vector_ids, np.bincount(inverse, products).round(DECIMALS)


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indices of several half-open ranges and the length of each range."""
    counts = ends - starts
    offsets = np.repeat(ends - counts.cumsum(), counts)
    return offsets + np.arange(len(offsets)), counts
