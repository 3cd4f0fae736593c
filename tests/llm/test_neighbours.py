"""Multiprobe search against brute force: recall, exact scores, ties and invalid vectors."""

from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from branchwise.llm import neighbours, queries
from branchwise.llm.neighbours import nearest_neighbours
from branchwise.llm.norm_ranges import MAX_RANGES, compute_norm_ranges
from branchwise.llm.pstable import MAX_TABLES, HashTables
from branchwise.llm.vectors import BestMatches


def table(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")
    return df.selectExpr("*", "'kept' AS id", "'kept' AS vector", "'kept' AS score")


def make_clustered_vectors(count, dimension=16):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(count // 50, dimension))
    vectors = centres.repeat(50, axis=0) + 0.15 * rng.normal(size=(count, dimension))
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def brute_force_knn(vectors, query_id, k):
    scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
    return [
        vec_id for vec_id in np.argsort(-scores, kind="stable") if vec_id != query_id
    ][:k], scores


def recall_at_k(result, vectors, k):
    rows, hits = sorted(result.collect()), 0
    for query_id in range(0, len(vectors), 20):
        nearest, scores = brute_force_knn(vectors, query_id, k)
        matches = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in matches] == list(range(1, k + 1))
        assert matches == sorted(matches, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in matches] == pytest.approx(
            scores[[row.vec_id for row in matches]], 1e-12
        )
        hits += len({row.vec_id for row in matches} & set(nearest))
    return hits / len(rows)


def test_report_meets_target_recall_on_sample_data(spark, medium_dir):
    embeddings = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.stack(embeddings["embedding"].to_numpy())
    assert (
        recall_at_k(queries.embedding_neighbours(spark, medium_dir), vectors, 20) >= 0.9
    )


def test_recall_holds_for_unsampled_queries_with_skewed_buckets_and_varying_norms(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = make_clustered_vectors(3000) * rng.uniform(0.5, 2, (3000, 1)).astype(
        np.float32
    )
    vectors[::3] = vectors[0] + rng.normal(0, 1e-3, (1000, 16))
    vectors[::6] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result = nearest_neighbours(
        vectors_df, queries_df, k=10, sample_queries=60, cell_values=16 * 200
    )
    assert recall_at_k(result, vectors, 10) >= 0.9


def test_fitted_index_scans_small_fraction_of_clustered_data():
    vectors = make_clustered_vectors(20_000).astype(float)
    query_ids = np.arange(0, 20_000, 200)
    nearest = np.concatenate(
        [brute_force_knn(vectors, query_id, 10)[0] for query_id in query_ids]
    )
    query_indices = np.arange(len(query_ids)).repeat(10)
    index = HashTables(16, 1.0, 8).fitted(
        vectors[query_ids], query_indices, vectors[nearest], 20_000, 0.95, 256
    )
    buckets = index.buckets(vectors)
    visited = [
        np.isin(buckets, probed).any(axis=1).mean()
        for probed in index.probed(vectors[query_ids])
    ]
    assert np.mean(visited) < 0.05


def test_high_norm_outliers_do_not_degrade_index(spark, monkeypatch):
    vectors = make_clustered_vectors(10_000)
    indexes = {}
    original_fit = neighbours._fit
    vectors[[1, 5001]] *= np.float32([[10], [100]])

    def spy_fit(*args):
        indexes.update(original_fit(*args))
        return indexes

    monkeypatch.setattr(neighbours, "_fit", spy_fit)
    vectors_df = table(spark, enumerate(vectors.tolist()))
    result = nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 20 = 0"))
    assert recall_at_k(result, vectors, 20) >= 0.9
    assert [norm_range.rows for norm_range in indexes] == [1, 1, 9998]
    *_, index = indexes.values()
    buckets = index.buckets(np.delete(vectors, [1, 5001], axis=0))
    visited = [
        np.isin(buckets, probed).any(axis=1) for probed in index.probed(vectors[::100])
    ]
    assert np.mean(visited) < 0.05


def test_range_count_is_capped_for_widely_spread_norms(spark):
    ranges = compute_norm_ranges(
        spark.range(1000).selectExpr("pow(1.5, id % 100) AS norm")
    )
    assert (
        len(ranges) == MAX_RANGES
        and sum(norm_range.rows for norm_range in ranges) == 1000
    )
    assert all(
        upper.shortest > lower.radius for upper, lower in zip(ranges, ranges[1:])
    )


def test_unreachable_recall_uses_max_tables_without_disabling_hashing():
    vectors = make_clustered_vectors(200).astype(float)
    index = HashTables(16, 1.0, 4).fitted(
        vectors[:5], np.arange(5), vectors[5:10], 200, 1.1, 8
    )
    assert index.tables == MAX_TABLES and index.functions > 0


def test_exact_search_has_full_recall(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 16)).astype(np.float32)
    vectors_df = table(spark, enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result = nearest_neighbours(
        vectors_df, queries_df, k=5, cell_values=16 * 100, exact=True
    )
    assert recall_at_k(result, vectors, 5) == 1


def test_splitting_tables_into_waves_preserves_hashes():
    vectors = make_clustered_vectors(200).astype(float)
    index = HashTables(16, 1.0, tables=3, functions=5, probes=9)
    for hash_fn in (HashTables.buckets, HashTables.probed):
        wave_hashes = np.hstack([hash_fn(wave, vectors) for wave in index.in_waves(2)])
        assert np.array_equal(wave_hashes, hash_fn(index, vectors))


def test_result_is_independent_of_wave_size(spark):
    vectors_df = table(
        spark, enumerate(make_clustered_vectors(1000).tolist())
    ).coalesce(2)
    search = partial(
        nearest_neighbours,
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        k=10,
        tables=2,
    )
    assert sorted(search(wave_values=1).collect()) == sorted(search().collect())


def test_score_threshold_drops_lower_scores_and_keeps_ties():
    top_k = BestMatches(
        np.array([0]), np.array([[1.0]]), k=3, radius=3.0, floors=np.array([2.0])
    )
    top_k.offer(np.array([0]), np.array([1, 2, 3]), np.array([[1.0], [2.0], [3.0]]))
    assert top_k.batch()["vec_id"].to_pylist() == [3, 2]


def test_deduplicates_queries_and_excludes_self_matches(spark, monkeypatch):
    searched_ids = set()
    original_search = neighbours._search

    def spy_search(vectors, queries_df, *args):
        searched_ids.update(row.id for row in queries_df.collect())
        return original_search(vectors, queries_df, *args)

    monkeypatch.setattr(neighbours, "_search", spy_search)
    vectors_df = table(
        spark, [(vec_id, [1.0, -0.0 if vec_id % 2 else 0.0]) for vec_id in range(300)]
    )
    expected = [
        (query_id, rank, vec_id, 1.0)
        for query_id in range(300)
        for rank, vec_id in enumerate(
            [vec_id for vec_id in range(3) if vec_id != query_id][:2], 1
        )
    ]
    assert sorted(nearest_neighbours(vectors_df, vectors_df, k=2).collect()) == expected
    assert searched_ids == {0}


def test_skips_invalid_vectors_and_breaks_ties_by_id(spark):
    nan, inf = float("nan"), float("inf")
    valid_rows = [
        (0, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (1, [2.0, 0.0]),
        (1, [2.0, 0.0]),
        (3, [-1.0]),
    ]
    invalid_vectors = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0]]
    vectors_df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    )
    result = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(result.collect()) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    result = nearest_neighbours(table(spark, rows), table(spark, rows))
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"]
        and result.collect() == []
    )
