"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Each vector is routed to its bucket in every hash table, and each query to the buckets it probes.
Buckets are hash-partitioned into *cells* of bounded size, which serve as the shuffle key, and hot
buckets are salted across several cells. A task loads one cell's vectors, streams its queries, and
keeps the top matches by exact score. Identical queries are deduplicated first to avoid skew.

Each norm range has its own tables, and the largest norms are searched first. Large tables are
searched in *waves*, so shuffle disk usage stays at one table's worth however many there are. Each
wave's candidates are merged into the running top-k, whose last score becomes the query's floor.
Later waves prune matches below the floor and skip ranges whose norms are too small to reach it.

The tables are fitted to the data: brute-force search gives the ground truth for a query sample, and
the slot width, hash functions and probes are tuned to reach the target recall on that sample.
"""

import logging
import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchwise.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    differs_from_previous,
    splitmix64_mix,
    build_ranges,
    iter_key_groups,
)
from branchwise.llm.norm_ranges import NormRange, norm, compute_norm_ranges
from branchwise.llm.pstable import BUCKET_ROWS, HashTables
from branchwise.llm.vectors import (
    MATCHES_SCHEMA,
    BestMatches,
    as_matrix,
    select_top_k,
    select_valid_vectors,
)
from branchwise.llm.workers import Batches, map_batches
from branchwise.operators.joins import lookup
from branchwise.operators.roster import first_per_key
from branchwise.scratch import Workspace, spool

# A bucket must exceed this fraction of a table to be hot, which bounds the broadcast bucket list.
MIN_HOT_SHARE = 1 / 100_000

# Maximum number of values processed in one routing step.
_ROUTING_BATCH_SIZE = 1 << 18
_log = logging.getLogger(__name__)


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    tables: int = 4,
    max_probes: int = 256,
    sample_queries: int = 256,
    cell_values: int = 1 << 22,
    wave_values: int = 1 << 28,
    exact: bool = False,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` found per query.

    Both inputs need ``vec_id`` and ``embedding``. The score is the exact inner product in double
    precision; ties go to the smaller id, and no query matches its own id. The ``recall`` target is
    measured on a sample of at most ``sample_queries`` queries. A task holds about ``cell_values``
    values, and a wave as many tables as fit in ``wave_values`` (at least one). Neither affects the
    result. ``exact`` skips hashing and compares every query with all vectors, cell by cell.

    Rows with a null id are dropped, as are vectors that are null, zero or contain a null or
    non-finite value. Duplicate ids keep their smallest vector. Shorter vectors are zero-padded. A
    query whose probes find fewer than ``k`` other vectors falls back to brute force. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    spark = embeddings.sparkSession
    top_matches = select_top_k(spark.createDataFrame([], MATCHES_SCHEMA).limit(0), k)
    # Keep one extra candidate, since one of them may be a self-match.
    num_candidates = k + 1
    with Workspace(spark) as workspace:
        valid_vectors = _limit_duplicate_vectors(
            select_valid_vectors(embeddings), num_candidates
        )
        vectors = workspace.spool(valid_vectors.withColumn("norm", norm()))
        valid_queries = workspace.spool(select_valid_vectors(queries))

        shape_aggs = (F.count("*"), F.max(F.size("vector")))
        vector_count, dimension, radius = vectors.agg(
            *shape_aggs, F.max("norm")
        ).first()
        query_count, query_dimension = valid_queries.agg(*shape_aggs).first()
        if not (vector_count and query_count):
            return top_matches
        flat_index = HashTables(max(dimension, query_dimension), radius, tables=1)
        rows_per_cell = max(cell_values // flat_index.dimension, 1)

        sample_key = F.pmod(F.xxhash64("id"), F.lit(query_count))
        sample = (
            valid_queries.filter(sample_key < 4 * sample_queries)
            .orderBy(sample_key, "id")
            .limit(sample_queries)
        )
        unfitted_index = replace(flat_index, tables=tables)
        indexes = (
            {}
            if exact
            else _fit(unfitted_index, vectors, sample, k, recall, max_probes)
        )
        unique_queries = workspace.spool(
            first_per_key(valid_queries, ["vector"], ["id"])
        )
        for norm_range, index in indexes.items():
            range_vectors = vectors.filter(
                F.col("norm").between(norm_range.shortest, norm_range.radius)
            )
            cells = _Cells.of(index, range_vectors, norm_range.rows, rows_per_cell)
            can_reach_floor = norm() * norm_range.radius * (1 + 1e-9) >= F.col("floor")
            for wave in index.in_waves(
                max(wave_values // (norm_range.rows * index.dimension), 1)
            ):
                active_queries = _add_score_floors(
                    unique_queries, top_matches, num_candidates
                ).filter(can_reach_floor)
                matches = _search(
                    range_vectors,
                    active_queries,
                    replace(cells, index=wave),
                    num_candidates,
                )
                top_matches = workspace.spool(
                    _merged(top_matches, matches, num_candidates)
                )

        fallback_queries = workspace.spool(
            _add_score_floors(unique_queries, top_matches, num_candidates).filter(
                F.col("floor") == -math.inf
            )
        )
        if fallback_count := fallback_queries.count():
            log_level = logging.INFO if exact else logging.WARNING
            _log.log(
                log_level,
                "%d queries are compared with all %d vectors",
                fallback_count,
                vector_count,
            )
            flat_cells = _Cells.of(flat_index, vectors, vector_count, rows_per_cell)
            top_matches = _merged(
                top_matches,
                _search(vectors, fallback_queries, flat_cells, num_candidates),
                num_candidates,
            )
        return spool(
            _select_query_matches(valid_queries, unique_queries, top_matches, k)
        )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` smallest ids per distinct vector, since no others can rank in the top ``k``."""
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        vectors.withColumn("number", row_number)
        .filter(F.col("number") <= k)
        .drop("number")
    )


def _select_query_matches(
    queries: DataFrame, unique_queries: DataFrame, top_matches: DataFrame, k: int
) -> DataFrame:
    """Join each query to the top ``k`` matches found for its vector, excluding self-matches."""
    matches = F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias(
        "matches"
    )
    matches_by_vector = unique_queries.join(
        top_matches.groupBy(F.col("query_id").alias("id")).agg(matches), "id"
    )
    non_self_matches = F.filter("matches", lambda match: match["vec_id"] != F.col("id"))
    return (
        lookup(queries, matches_by_vector.drop("id"), ["vector"], "inner")
        .select(
            "id", F.posexplode(F.slice(non_self_matches, 1, k)).alias("place", "match")
        )
        .selectExpr(
            "id AS query_id", "place + 1 AS rank", "match.vec_id", "match.score"
        )
    )


def _add_score_floors(queries: DataFrame, top_matches: DataFrame, k: int) -> DataFrame:
    """Add ``floor``: each query's ``k``-th best score so far, or negative infinity if it has none."""
    kth_scores = top_matches.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    return queries.join(kth_scores, "id", "left").fillna({"floor": -math.inf})


def _merged(top_matches: DataFrame, new_matches: DataFrame, k: int) -> DataFrame:
    return select_top_k(top_matches.drop("rank").unionByName(new_matches), k)


def _fit(
    index: HashTables,
    vectors: DataFrame,
    sample: DataFrame,
    k: int,
    recall: float,
    max_probes: int,
) -> dict[NormRange, HashTables]:
    """Fit hash tables for each norm range to the sample's true neighbours in that range."""
    sample_table = sample.toArrow().sort_by("id")
    ids = sample_table["id"].to_numpy()
    queries = as_matrix(sample_table["vector"].combine_chunks(), index.dimension)

    def search_brute_force(batches: Batches) -> Batches:
        top_k = BestMatches(ids, queries, k + 1, index.radius)
        for batch in batches:
            matrix = as_matrix(batch["vector"], index.dimension)
            top_k.offer(np.arange(len(ids)), batch["id"].to_numpy(), matrix)
        yield top_k.batch()

    non_self_matches = map_batches(vectors, search_brute_force, MATCHES_SCHEMA).filter(
        "query_id <> vec_id"
    )
    exact_matches = F.broadcast(select_top_k(non_self_matches, k))
    ground_truth = vectors.join(exact_matches, F.col("id") == F.col("vec_id")).toArrow()
    ground_truth = ground_truth.sort_by(
        [("query_id", "ascending"), ("rank", "ascending")]
    )
    query_indices = np.searchsorted(ids, ground_truth["query_id"].to_numpy())
    norms = ground_truth["norm"].to_numpy()
    neighbours = as_matrix(ground_truth["vector"].combine_chunks(), index.dimension)

    def fit_range(norm_range: NormRange) -> HashTables:
        scaled_index = replace(index, radius=norm_range.radius)
        if norm_range.rows <= BUCKET_ROWS:
            return replace(scaled_index, tables=1)
        in_range = (norm_range.shortest <= norms) & (norms <= norm_range.radius)
        # If no true neighbours fall in this range, fit on all of them, rescaled to its radius.
        training_pairs = (
            query_indices,
            neighbours * (norm_range.radius / norms[:, None]),
        )
        if in_range.any():
            training_pairs = (query_indices[in_range], neighbours[in_range])
        fitted_index = scaled_index.fitted(
            queries, *training_pairs, norm_range.rows, recall, max_probes
        )
        achieved_recall = fitted_index.recalls(queries, *training_pairs)[-1]
        log_level = logging.INFO if achieved_recall >= recall else logging.WARNING
        _log.log(log_level, "%s has a recall of %.3f", fitted_index, achieved_recall)
        return fitted_index

    return {
        norm_range: fit_range(norm_range) for norm_range in compute_norm_ranges(vectors)
    }


@dataclass(frozen=True)
class _Cells:
    """Partition layout: ``per_table`` cells per table, plus hot-bucket ranges in ``hot_bounds``."""

    index: HashTables
    per_table: int
    hot: np.ndarray
    hot_bounds: np.ndarray

    @classmethod
    def of(
        cls, index: HashTables, vectors: DataFrame, rows: int, rows_per_cell: int
    ) -> "_Cells":
        def compute_bucket_sizes(batches: Batches) -> Batches:
            for batch in batches:
                buckets = index.buckets(as_matrix(batch["vector"], index.dimension))
                unique_buckets, counts = np.unique(buckets, return_counts=True)
                yield pa.record_batch({"bucket": unique_buckets, "size": counts})

        sizes = map_batches(
            vectors, compute_bucket_sizes, "bucket long, size long"
        ).groupBy("bucket")
        sizes = sizes.agg(F.sum("size").alias("size"))
        is_hot = F.col("size") > max(rows_per_cell, rows * MIN_HOT_SHARE)
        hot_buckets = sizes.filter(is_hot).toArrow().sort_by("bucket")
        cells_per_table = math.ceil(rows / rows_per_cell)
        hot_bounds = index.tables * cells_per_table + lengths_to_offsets(
            -(-hot_buckets["size"].to_numpy() // rows_per_cell)
        )
        return cls(index, cells_per_table, hot_buckets["bucket"].to_numpy(), hot_bounds)

    def route(self, batches: Batches, is_query: bool) -> Batches:
        """Emit one row per cell a vector or query is assigned to, with its ``buckets`` there."""
        batch_size = max(
            _ROUTING_BATCH_SIZE
            // max(self.index.probes * is_query, self.index.dimension),
            1,
        )
        for batch in _limit_batch_size(
            max(batch_size // self.index.tables, 1), batches
        ):
            assignments = self._visits(batch, is_query)
            for chunk in _limit_batch_size(batch_size, [assignments]):
                routed = batch.take(chunk["row"]).append_column("cell", chunk["cell"])
                yield routed.append_column("buckets", chunk["buckets"])

    def _visits(self, batch: pa.RecordBatch, is_query: bool) -> pa.RecordBatch:
        """Assign each vector to one of its bucket's cells, and replicate queries to all of them."""
        matrix = as_matrix(batch["vector"], self.index.dimension)
        buckets = (
            self.index.probed(matrix)
            if is_query
            else self.index.buckets(matrix)[:, :, None]
        )
        rows, tables, _ = (axis.ravel() for axis in np.indices(buckets.shape))
        buckets = buckets.ravel()
        cells, counts = self._cells_of(buckets, tables)
        if is_query:
            cell_ranges = build_ranges(cells, counts)
            rows, buckets, cells = (
                rows[cell_ranges.owners],
                buckets[cell_ranges.owners],
                cell_ranges.values,
            )
        else:
            cells += _hash_partition(batch["id"].to_numpy()[rows], counts)
        order = np.lexsort((cells, rows))
        rows, cells = rows[order], cells[order]
        group_starts = np.flatnonzero(differs_from_previous(rows, cells))
        bucket_lists = Ragged(
            buckets[order], np.append(group_starts, len(order))
        ).as_lists()
        return pa.record_batch(
            {
                "row": rows[group_starts],
                "cell": cells[group_starts],
                "buckets": bucket_lists,
            }
        )

    def _cells_of(
        self, buckets: np.ndarray, tables: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first cell id and the cell count for each bucket."""
        cells = tables * self.per_table + _hash_partition(buckets, self.per_table)
        counts = np.ones_like(cells)
        is_hot = np.isin(buckets, self.hot)
        hot_indices = np.searchsorted(self.hot, buckets[is_hot])
        cells[is_hot], counts[is_hot] = (
            self.hot_bounds[hot_indices],
            np.diff(self.hot_bounds)[hot_indices],
        )
        return cells, counts


def _limit_batch_size(rows: int, batches: Iterable[pa.RecordBatch]) -> Batches:
    return (
        batch[start : start + rows]
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def _hash_partition(keys: np.ndarray, num_partitions: np.ndarray | int) -> np.ndarray:
    return splitmix64_mix(keys.view(np.uint64)).view(np.int64) % num_partitions


def _search(vectors: DataFrame, queries: DataFrame, cells: _Cells, k: int) -> DataFrame:
    broadcast_cells = vectors.sparkSession.sparkContext.broadcast(cells)
    index = cells.index

    def route_to_cells(rows: DataFrame, is_query: bool) -> DataFrame:
        vector_type = rows.schema["vector"].dataType.simpleString()
        schema = f"id long, vector {vector_type}, floor double, cell long, buckets array<long>"
        routed_df = map_batches(
            rows, lambda batches: broadcast_cells.value.route(batches, is_query), schema
        )
        return routed_df.withColumn("is_query", F.lit(int(is_query)))

    def search_cells(batches: Batches) -> Batches:
        chunks = (
            chunk
            for batch in filter(len, batches)
            for chunk in iter_key_groups(batch, "cell", "is_query")
        )
        for _, cell_chunks in groupby(chunks, lambda chunk: chunk["cell"][0].as_py()):
            stored_cell = None
            for is_query, group in groupby(
                cell_chunks, lambda chunk: chunk["is_query"][0].as_py()
            ):
                if not is_query:
                    stored_cell = _StoredCell(pa.concat_batches(list(group)), index)
                elif stored_cell:
                    yield from (stored_cell.best_matches(chunk, k) for chunk in group)

    candidates = vectors.select(
        "id", "vector", F.lit(None).cast("double").alias("floor")
    )
    combined_df = route_to_cells(candidates, False).unionByName(
        route_to_cells(queries, True)
    )
    partitioned_df = combined_df.repartition("cell").sortWithinPartitions(
        "cell", "is_query"
    )
    return map_batches(partitioned_df, search_cells, MATCHES_SCHEMA)


class _StoredCell:
    """The vectors of one cell, sorted by bucket."""

    def __init__(self, rows: pa.RecordBatch, index: HashTables) -> None:
        buckets = Ragged.of_lists(rows["buckets"]).values
        order = np.argsort(buckets)
        self._index = index
        self._buckets = buckets[order]
        self._ids = rows["id"].to_numpy()[order]
        self._vectors = as_matrix(rows["vector"].take(order), index.dimension)

    def best_matches(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        matrix = as_matrix(queries["vector"], self._index.dimension)
        ids = queries["id"].to_numpy()
        floors = queries["floor"].to_numpy()
        top_k = BestMatches(ids, matrix, k, self._index.radius, floors)
        probes = Ragged.of_lists(queries["buckets"])
        order = np.argsort(probes.values)
        group_starts = np.flatnonzero(differs_from_previous(probes.values[order]))
        queries_by_bucket = Ragged(
            probes.owners[order], np.append(group_starts, len(order))
        )
        probed_buckets = probes.values[order[group_starts]]
        starts, ends = (
            np.searchsorted(self._buckets, probed_buckets, side)
            for side in ("left", "right")
        )
        for query_indices, start, end in zip(
            queries_by_bucket.rows(), starts.tolist(), ends.tolist(), strict=True
        ):
            if start < end:
                top_k.offer(
                    query_indices, self._ids[start:end], self._vectors[start:end]
                )
        return top_k.batch()
