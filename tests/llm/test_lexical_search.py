"""The search ranks as scoring every pair does, although it scores few of them."""

import math
import random
import re
from collections import Counter
from unittest.mock import patch

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from branchwise.llm import lexical_search, norm_buckets, queries
from branchwise.llm.arrays import lengths_to_offsets
from branchwise.llm.lexical_search import Bm25, search
from branchwise.llm.norm_buckets import Sparse, TopProducts
from branchwise.llm.report_sql import BEST_MATCHES_SQL
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_rows, random_text
from tests.meter import metered
from tests.support import row_multiset
from tests.support import settings as session_settings


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower() for term in found]


def brute_force_bm25(rows, items, k, k1=12, b=25):
    docs = [
        (doc_id, Counter(terms(text))) for doc_id, text in rows if doc_id is not None
    ]
    docs = [(doc_id, counts, counts.total()) for doc_id, counts in docs if counts]
    total = sum(length for _, _, length in docs)
    holders = Counter(term for _, counts, _ in docs for term in counts)

    def impact(term, count, length):
        weight = math.floor(
            1000 * math.log((2 * len(docs) + 2) / (2 * holders[term] + 1))
        )
        norm = 100 - b + b * length * len(docs) // total
        return count and weight * (10**9 * count // (1000 * count + k1 * norm))

    ranking = Counter()
    for item_id, text in items:
        asked = terms(text)
        scores = [
            (-sum(impact(term, counts[term], length) for term in asked), doc_id)
            for doc_id, counts, length in docs
        ]
        best = enumerate(sorted(scores)[:k], 1)
        ranking.update(
            (item_id, rank, doc_id, -score) for rank, (score, doc_id) in best if score
        )
    return ranking


def make_items_table(spark, items):
    table = spark.createDataFrame(items, "item_id long, text string")
    return table.withColumns(
        dict.fromkeys(["doc_id", "query", "block", "rank"], F.lit("ignored"))
    )


def to_sparse(matrix):
    rows, columns = np.nonzero(matrix)
    return Sparse(
        columns,
        matrix[rows, columns],
        lengths_to_offsets(np.count_nonzero(matrix, axis=1)),
    )


def brute_force_top_k(products, ids, k):
    return [
        (query, doc_id, -score)
        for query, scores in enumerate(products.tolist())
        for score, doc_id in sorted(
            (-score, doc_id) for score, doc_id in zip(scores, ids)
        )[:k]
        if score
    ]


@pytest.mark.parametrize(
    ("k", "bm25", "block_bytes"), [(20, Bm25(), 1 << 20), (3, Bm25(20, 100), 2500)]
)
def test_odd_rows_and_ties_are_ranked_as_all_pairs_are(spark, k, bm25, block_bytes):
    draw = random.Random(0)
    texts = [random_text(seed, draw.randrange(1, 90), 150) for seed in range(150)]
    rows = [*edge_case_rows(), *enumerate([*texts, *[texts[0]] * 60], 100)]
    asked = [
        *EDGE_CASE_TEXTS,
        texts[0],
        texts[1].upper(),
        random_text(7, 900, 150),
        "NAÏVE nowhere",
    ]
    items = [*enumerate(asked), (3, "x"), (None, "no id")]
    docs = documents(spark, rows).withColumns({"score": F.lit(1), "item_id": F.lit(1)})
    found = search(docs, make_items_table(spark, items), k, bm25, block_bytes)
    assert row_multiset(found) == brute_force_bm25(
        rows, items, k, bm25.k1_tenths, bm25.b_percent
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [(1, "word")]),
        ([(1, "word")], []),
        ([(1, None)], [(1, "a")]),
        ([(1, "a")], [(1, "?")]),
    ],
)
def test_without_terms_on_both_sides_nothing_is_found(spark, rows, items):
    found = search(documents(spark, rows), make_items_table(spark, items))
    assert (
        found.columns == ["item_id", "rank", "doc_id", "score"]
        and found.collect() == []
    )


def test_waves_lose_no_tie_and_no_match_of_a_query_that_has_few(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "WAVE_GROWTH", 2)
    texts = [random_text(seed, 20, 150) for seed in range(100)]
    rows = list(enumerate([*texts, *[texts[0]] * 60, "rare", "rare too", None]))
    items = list(enumerate([*texts[:9], "rare", "nowhere", None]))
    found = search(
        documents(spark, rows, partitions=9), make_items_table(spark, items), k=3
    )
    assert row_multiset(found) == brute_force_bm25(rows, items, 3)


def test_floors_of_earlier_waves_spare_later_tasks_most_matches(spark, monkeypatch):
    rows = [(seed, random_text(seed, 20 + seed % 30, 150)) for seed in range(20 * 20)]
    docs = documents(spark, rows, partitions=20)
    items = make_items_table(spark, rows[:200])

    def searched_in_waves_of(growth):
        monkeypatch.setattr(lexical_search, "WAVE_GROWTH", growth)
        task_per_file = {"spark.sql.files.openCostInBytes": "128m"}
        with session_settings(spark, task_per_file), metered(spark) as work:
            found = row_multiset(search(docs, items, k=10))
        return found, work.rows_shuffled

    (found, shuffled), (expected, shuffled_at_once) = map(searched_in_waves_of, (5, 99))
    assert found == expected and shuffled < 0.6 * shuffled_at_once


def test_the_report_equals_its_sql(spark, medium_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
    expected = Counter(connection.sql(BEST_MATCHES_SQL).fetchall())
    assert (
        expected
        and row_multiset(queries.benchmark_search(spark, medium_dir)) == expected
    )


@settings(deadline=None, max_examples=300)
@given(
    arrays(np.int64, (4, 5), elements=st.integers(0, 3), fill=st.nothing()),
    arrays(
        np.int64, (24, 5), elements=st.sampled_from([0, 0, 1, 2, 3, 10**15, 10**15 + 1])
    ),
    st.permutations(range(24)),
    st.integers(1, 4),
    st.integers(1, 9),
)
def test_no_bound_drops_a_best_product_or_a_tie(asked, vectors, ids, k, bucket):
    top = TopProducts(to_sparse(asked), 5, k)
    with patch.multiple(norm_buckets, BUCKET_VECTORS=bucket, _STEP_VALUES=30):
        for half in (slice(12), slice(12, None)):
            top.offer(np.array(ids[half]), to_sparse(vectors[half]))
    assert list(map(tuple, top.best().T.tolist())) == brute_force_top_k(
        asked @ vectors.T, ids, k
    )


def test_short_vectors_are_never_visited_and_few_others_are_scored():
    draw = np.random.default_rng(0)
    scales = np.where(np.arange(20_000) % 5 == 0, 1000, 1)[:, None]
    vectors = (
        draw.integers(1, 100, (20_000, 200))
        * (draw.random((20_000, 200)) < 0.05)
        * scales
    )
    asked = (draw.random((30, 200)) < 0.05).astype(np.int64)
    top = TopProducts(to_sparse(asked), 200, 10)
    top.offer(np.arange(20_000), to_sparse(vectors))
    assert list(map(tuple, top.best().T.tolist())) == brute_force_top_k(
        asked @ vectors.T, range(20_000), 10
    )
    assert top.pairs["visited"] < 0.25 * top.pairs["offered"]
    assert top.pairs["scored"] < 0.1 * top.pairs["visited"]
