"""Exact top-k inner product search over sparse vectors with norm buckets (Teflioudi et al., 2015).

Vectors are sorted by descending norm and split into buckets. Each query has a score threshold
(``floors``), its ``k``-th best score so far. Three steps avoid computing most inner products:

1. By the Cauchy-Schwarz inequality, a query can stop at the first bucket whose maximum norm is too
   small to reach its threshold.
2. Within a bucket, the query's lowest-contributing coordinates are deferred, as long as their total
   stays well below the threshold even at the bucket's maximum values. Only the remaining *focus*
   coordinates are looked up. A vector is a candidate if its partial score on those, plus an upper
   bound on the rest, reaches the threshold.
3. Candidates are scored exactly, using integer arithmetic.

All values are non-negative integers. Pruning never drops a tie.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from branchwise.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    differs_from_previous,
    build_ranges,
)

BUCKET_VECTORS = 2048
# Fraction of the threshold that deferred coordinates may contribute. Higher values prune less.
DEFERRED_FRACTION = 0.5

# Maximum number of elements in a working array, unless a single vector exceeds it.
_STEP_VALUES = 1 << 21
# Norms are floating point, so bounds derived from them are widened to cover rounding error.
_TOLERANCE_FACTOR = 1 + 1e-9


class Sparse(NamedTuple):
    """Sparse vectors in CSR layout, with ascending coordinates within each vector.

    Vector ``i`` has the ``coordinates`` and ``values`` from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    coordinates: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return Ragged(self.values, self.bounds).owners

    def squared_lengths(self) -> np.ndarray:
        return np.bincount(
            self.owners, np.square(self.values, dtype=float), len(self.sizes)
        )

    def take(self, rows: np.ndarray) -> "Sparse":
        starts = self.bounds[rows]
        indices, offsets = build_ranges(starts, self.bounds[rows + 1] - starts)
        return Sparse(self.coordinates[indices], self.values[indices], offsets)


class TopProducts:
    """Tracks each query's top ``k`` positive inner products, breaking ties by vector id.

    ``pairs`` counts the query-vector pairs that were ``offered``, ``visited`` after norm pruning
    and ``scored`` after coordinate pruning. ``floors`` are positive score thresholds already met
    by ``k`` vectors elsewhere, so lower scores can be skipped.
    """

    def __init__(
        self, queries: Sparse, dimension: int, k: int, floors: np.ndarray | int = 1
    ) -> None:
        self._queries = queries
        self._dimension = dimension
        self._k = k
        self._lengths = np.sqrt(queries.squared_lengths())
        self._floors = np.full(len(self._lengths), floors, np.int64)
        self._best = np.zeros((3, 0), np.int64)
        self.pairs: Counter[str] = Counter()

    def best(self) -> np.ndarray:
        """Return the top matches as three rows: query index, vector id and inner product."""
        return self._best

    def offer(self, ids: np.ndarray, vectors: Sparse) -> None:
        self.pairs["offered"] += len(ids) * len(self._floors)
        sq_norms = vectors.squared_lengths()
        norm_order = np.argsort(-sq_norms, kind="stable")
        for start in range(0, len(ids), BUCKET_VECTORS):
            members = norm_order[start : start + BUCKET_VECTORS]
            upper_bounds = (
                self._lengths * np.sqrt(sq_norms[members[0]]) * _TOLERANCE_FACTOR
            )
            active_idx = np.flatnonzero(upper_bounds >= self._floors)
            if not len(active_idx):
                break
            self.pairs["visited"] += len(members) * len(active_idx)
            bucket = _Bucket(vectors.take(members), sq_norms[members], self._dimension)
            matches = [self._best]
            for chunk in _iter_chunks(
                active_idx, self._queries.sizes[active_idx] * len(members)
            ):
                queries = self._queries.take(chunk)
                rows, columns = bucket.survivors(queries, self._floors[chunk], self._k)
                self.pairs["scored"] += len(rows)
                scores = bucket.products(queries, rows, columns)
                matches.append(
                    self._top(np.stack([chunk[rows], ids[members[columns]], scores]))
                )
            self._best = self._top(np.hstack(matches))

    def _top(self, matches: np.ndarray) -> np.ndarray:
        """Return each query's top ``k`` matches and raise its threshold to the ``k``-th score."""
        matches = matches[:, matches[2] >= self._floors[matches[0]]]
        query_idx, _, scores = matches = matches[
            :, np.lexsort((matches[1], -matches[2], matches[0]))
        ]
        ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) + 1
        self._floors[query_idx[ranks == self._k]] = scores[ranks == self._k]
        return matches[:, ranks <= self._k]


class _Bucket:
    """Vectors of similar norm, with an inverted index by coordinate."""

    def __init__(self, vectors: Sparse, sq_norms: np.ndarray, dimension: int) -> None:
        self._squares = sq_norms
        self._dimension = dimension
        self._values = vectors.values
        self._cells = vectors.owners * dimension + vectors.coordinates
        order = np.argsort(vectors.coordinates)
        offsets = lengths_to_offsets(
            np.bincount(vectors.coordinates, minlength=dimension)
        )
        self._lists = Sparse(vectors.owners[order], vectors.values[order], offsets)
        self._greatest = np.zeros(dimension, np.int64)
        np.maximum.at(self._greatest, vectors.coordinates, vectors.values)

    def survivors(
        self, queries: Sparse, floors: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query and vector indices of candidate pairs that may rank in the top ``k``."""
        query_idx = queries.owners
        weights = queries.values
        shape = (len(floors), len(self._squares))
        max_terms = weights * self._greatest[queries.coordinates]
        order = np.lexsort((max_terms, query_idx))
        totals = lengths_to_offsets(max_terms[order])
        is_deferred = (
            totals[1:] - totals[queries.bounds[query_idx]]
            < DEFERRED_FRACTION * floors[query_idx]
        )
        deferred = order[is_deferred]
        focus = order[~is_deferred]

        postings = self._lists.take(queries.coordinates[focus])
        flat_idx = (
            np.repeat(query_idx[focus] * shape[1], postings.sizes)
            + postings.coordinates
        )
        partial = np.zeros(shape, np.int64)
        np.add.at(
            partial.ravel(),
            flat_idx,
            np.repeat(weights[focus], postings.sizes) * postings.values,
        )
        focus_sq = np.bincount(
            flat_idx, np.square(postings.values, dtype=float), partial.size
        ).reshape(shape)
        if shape[1] > k:
            floors = np.maximum(floors, np.partition(partial, -k)[:, -k])

        max_deferred = np.zeros(shape[0], np.int64)
        np.add.at(max_deferred, query_idx[deferred], max_terms[deferred])
        rows, columns = np.nonzero(partial >= (floors - max_deferred)[:, None])
        deferred_sq = np.bincount(
            query_idx[deferred], np.square(weights[deferred], dtype=float), shape[0]
        )
        residual_sq = (
            self._squares[columns] * _TOLERANCE_FACTOR - focus_sq[rows, columns]
        )
        residual_bound = np.sqrt(deferred_sq[rows] * residual_sq) * _TOLERANCE_FACTOR
        is_candidate = residual_bound >= floors[rows] - partial[rows, columns]
        return rows[is_candidate], columns[is_candidate]

    def products(
        self, queries: Sparse, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros(len(rows), np.int64)
        for pairs in _iter_chunks(np.arange(len(rows)), queries.sizes[rows]):
            batch = queries.take(rows[pairs])
            flat_idx = (
                np.repeat(columns[pairs] * self._dimension, batch.sizes)
                + batch.coordinates
            )
            positions = np.minimum(
                np.searchsorted(self._cells, flat_idx), len(self._cells) - 1
            )
            terms = (
                batch.values
                * self._values[positions]
                * (self._cells[positions] == flat_idx)
            )
            scores[pairs] = np.add.reduceat(terms, batch.bounds[:-1])
        return scores


def _iter_chunks(items: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Split items into consecutive chunks with a total size of about ``_CHUNK_VALUES`` each."""
    starts = np.flatnonzero(
        differs_from_previous(lengths_to_offsets(sizes)[:-1] // _STEP_VALUES)
    )
    return iter(np.split(items, starts)[1:])
