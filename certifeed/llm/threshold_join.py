"""An inner-product threshold join using the index and bounds of L2AP (Anastasiu and Karypis, 2014).

A vector's suffix contributes at most its norm times the query's norm to a score. The longest suffix that
can't reach any threshold on its own is left out of the inverted index. A search accumulates partial
scores over the indexed prefixes, prunes pairs whose upper bound from the remaining norms is below their
threshold, and computes the suffix products for the few remaining candidates.
"""

from typing import NamedTuple

import numpy as np

from certifeed.llm.vectors import to_int64_scores, get_rows_per_batch

# Dimensions per posting list. Grouping them lets a single matrix product accumulate their scores.
LIST_DIMENSIONS = 32
# Bounds are widened by this fraction of the norms, so that rounding errors never prune a pair.
_TOLERANCE = 1e-9


class Matches(NamedTuple):
    """The pairs that reach their threshold, and the number of candidate pairs `verified` to find them."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray
    verified: int


def _suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the norm of each vector's suffix starting at each dimension, plus a final column of zeros."""
    squares = np.pad(vectors.astype(float) ** 2, ((0, 0), (0, 1)))
    return np.sqrt(squares[:, ::-1].cumsum(axis=1)[:, ::-1])


def compute_min_norm(queries: np.ndarray, thresholds: np.ndarray) -> float:
    """Return a lower bound on the norm a vector needs to reach the threshold of any of the integer queries."""
    return float((thresholds / np.maximum(_suffix_norms(queries)[:, 0], 1)).min()) * (
        1 - _TOLERANCE
    )


class PrefixIndex:
    """An inverted index of integer vectors that omits suffixes whose norm is below `min_norm`.

    Dimensions are sorted by descending mean square, which lengthens the omitted suffixes.
    """

    def __init__(self, vectors: np.ndarray, min_norm: float):
        self._order = np.argsort(
            -(vectors.astype(float) ** 2).sum(axis=0), kind="stable"
        )
        vectors = vectors[:, self._order]
        norms = _suffix_norms(vectors)
        prefix_mask = norms[:, :-1] >= min_norm
        self.prefix_lengths = prefix_mask.sum(axis=1)
        self._remaining_norms = norms[np.arange(len(vectors)), self.prefix_lengths]
        self._shortest = self.prefix_lengths.min()
        self._suffixes = np.ascontiguousarray(
            np.where(prefix_mask, 0, vectors)[:, self._shortest :]
        )

        prefixes = np.where(prefix_mask, vectors, 0)
        self._postings = []
        for start in range(0, self.prefix_lengths.max(), LIST_DIMENSIONS):
            dimensions = slice(start, start + LIST_DIMENSIONS)
            has_nonzero = (prefixes[:, dimensions] != 0).any(axis=1)
            rows = slice(None) if has_nonzero.all() else np.flatnonzero(has_nonzero)
            self._postings.append(
                (dimensions, rows, np.ascontiguousarray(prefixes[rows, dimensions]))
            )

    def search(
        self, queries: np.ndarray, thresholds: np.ndarray, eligible: np.ndarray
    ) -> Matches:
        """Find the pairs that reach their query's threshold. `eligible` is a vector-by-query mask of pairs to test."""
        queries = queries[:, self._order]
        partial_scores = np.zeros(eligible.shape, queries.dtype)
        for dimensions, rows, values in self._postings:
            partial_scores[rows] += values @ queries[:, dimensions].T

        norms = _suffix_norms(queries) * (1 + _TOLERANCE)
        bounds = np.ascontiguousarray(norms.T)[self.prefix_lengths]
        bounds *= self._remaining_norms[:, None]
        bounds += partial_scores.astype(float, copy=False)
        row_idx, query_idx = np.nonzero(
            (bounds >= thresholds - _TOLERANCE * np.abs(thresholds)) & eligible
        )

        scores = partial_scores[row_idx, query_idx]
        query_suffixes = np.ascontiguousarray(queries[:, self._shortest :])
        batch_size = get_rows_per_batch(query_suffixes.shape[1] + 1)
        for start in range(0, len(row_idx), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] += (
                self._suffixes[row_idx[batch]] * query_suffixes[query_idx[batch]]
            ).sum(axis=1)
        scores = to_int64_scores(scores)
        is_match = scores >= thresholds[query_idx]
        return Matches(
            query_idx[is_match], row_idx[is_match], scores[is_match], len(row_idx)
        )
