"""Embedding matrix helpers and exact top-k inner product search over candidate vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchwise.llm.arrays import Ragged
from branchwise.operators.roster import first_per_key

MATCHES_SCHEMA = "query_id long, vec_id long, score double"

# Maximum number of element-wise products per scoring step, reached when all scores tie.
_STEP_VALUES = 1 << 22
_CHUNK_VECTORS = 1024


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the smallest finite, nonzero ``vector`` for each non-null ``id``."""
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("vector", lambda value: value != 0)
    df = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    return first_per_key(
        df.filter(F.col("id").isNotNull() & is_finite & is_nonzero), ["id"], ["vector"]
    )


def as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padded to ``dimension``."""
    vectors = Ragged.of_lists(vectors)
    matrix = np.zeros((len(vectors.lengths), dimension))
    matrix[np.arange(dimension) < vectors.lengths[:, None]] = vectors.values
    return matrix


def select_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct matches per query. Spark also applies the limit pre-shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


class BestMatches:
    """Accumulates the top ``k`` candidate vectors for each query, breaking ties by id.

    ``floors`` are scores already reached by ``k`` vectors elsewhere, so lower scores can be pruned.
    """

    def __init__(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        radius: float,
        floors: np.ndarray | float = -np.inf,
    ) -> None:
        self._ids = ids
        self._queries = queries
        self._k = k
        self._floors = np.full(len(ids), floors)
        self._rounding = 1e-12 * radius * np.linalg.norm(queries, axis=1)
        self._found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._added = 0

    def offer(
        self, query_idx: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score candidate vectors against the queries at the indices in ``query_idx``."""
        for start in range(0, len(ids), _CHUNK_VECTORS):
            chunk = slice(start, start + _CHUNK_VECTORS)
            step = max(_STEP_VALUES // vectors[chunk].size, 1)
            for query_start in range(0, len(query_idx), step):
                self._score(
                    query_idx[query_start : query_start + step],
                    ids[chunk],
                    vectors[chunk],
                )

    def batch(self) -> pa.RecordBatch:
        self._prune()
        query_idx, ids, scores = self._found[0]
        return pa.record_batch(
            {"query_id": self._ids[query_idx], "vec_id": ids, "score": scores}
        )

    def _score(
        self, query_idx: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        queries = self._queries[query_idx]
        floors = self._floors[query_idx]
        approx_scores = queries @ vectors.T
        if len(ids) > 4 * self._k:
            floors = np.maximum(
                floors, np.partition(approx_scores, -self._k)[:, -self._k]
            )
        rows, columns = np.nonzero(
            approx_scores >= (floors - self._rounding[query_idx])[:, None]
        )
        # Matmul rounding varies by position. Sum sequentially so equal vectors get equal scores.
        scores = np.cumsum(queries[rows] * vectors[columns], axis=1)[:, -1].copy()
        self._found.append((query_idx[rows], ids[columns], scores))
        self._added += len(scores)
        if self._added > self._k * len(self._ids):
            self._prune()

    def _prune(self) -> None:
        query_idx, ids, scores = map(np.concatenate, zip(*self._found, strict=True))
        order = np.lexsort((ids, -scores, query_idx))
        ranks = (
            np.arange(len(order))
            - np.searchsorted(query_idx[order], query_idx[order])
            + 1
        )
        kth = order[ranks == self._k]
        top_k = order[ranks <= self._k]
        self._floors[query_idx[kth]] = scores[kth]
        self._found, self._added = [(query_idx[top_k], ids[top_k], scores[top_k])], 0
