"""Skewed groups are reduced or split before a shuffle, regardless of Arrow batch boundaries."""

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from branchwise.llm import exact_links, substrings
from branchwise.llm.arrays import rebatch_by_group
from branchwise.llm.sent_keys import EmittedKeyCache
from branchwise.scratch import Workspace
from tests.llm.corpus import random_text
from tests.support import settings

_SMALL_INTS = st.integers(-3, 3)


@hypothesis.settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=40).map(sorted), st.integers(1, 9))
def test_rebatching_keeps_each_group_in_one_batch(keys, batch_size):
    rows = pa.record_batch({"key": pa.array(keys, pa.int64())})
    batches = rebatch_by_group(
        (rows[i : i + batch_size] for i in range(0, len(keys), batch_size)), "key"
    )
    key_chunks = [batch["key"].to_pylist() for batch in batches]
    assert sum(key_chunks, []) == keys and sum(
        len(set(chunk)) for chunk in key_chunks
    ) == len(set(keys))


def test_passage_shared_by_all_documents_does_not_create_hot_key():
    texts = [f"{random_text(seed, 5)} {random_text(-1, 60)}" for seed in range(2, 1000)]
    ids = np.arange(len(texts))
    batch = pa.record_batch(
        {"doc": ids, "version": ids.astype(np.int32), "text": texts}
    )
    (emitted,) = substrings._extract_anchored_segments([batch], window=20)
    assert len(emitted["key"].unique()) == len(emitted)


@pytest.mark.parametrize("slice_rows", [1, 5])
def test_task_emits_bounded_rows_per_key_regardless_of_batch_count(slice_rows):
    texts = [
        f"{random_text(seed, 30)} {random_text(-1, 60)} {random_text(seed / 7, 9)}"
        for seed in range(2, 1000)
    ]
    ids = np.random.default_rng(0).permutation(len(texts))
    rows = pa.record_batch({"doc": ids, "version": ids.astype(np.int32), "text": texts})
    batches = (rows[i : i + slice_rows] for i in range(0, len(rows), slice_rows))
    emitted = pa.Table.from_batches(
        substrings._extract_anchored_segments(batches, window=20)
    )
    assert np.unique(emitted["key"].to_numpy(), return_counts=True)[1].max() < 20


@hypothesis.settings(deadline=None)
@given(
    st.lists(
        st.dictionaries(
            _SMALL_INTS, st.tuples(st.integers(0, 1), _SMALL_INTS), min_size=1
        )
    )
)
def test_key_cache_has_no_false_positives_on_slot_collisions(batches):
    cache, emitted = EmittedKeyCache(slots=3), []
    for segments in batches:
        rows = [(key, *segment) for key, segment in segments.items()]
        for row, is_duplicate, has_collision in zip(
            rows, *cache.settle(*np.array(rows).T), strict=True
        ):
            key, content, doc_id = row
            matches = [prev_row[1:] for prev_row in emitted if prev_row[0] == key]
            if is_duplicate:
                assert any(
                    prev_content == content and prev_id < doc_id
                    for prev_content, prev_id in matches
                )
            elif has_collision:
                assert len({prev_content for prev_content, _ in matches}) > 1
            else:
                emitted.append(row)


@pytest.mark.parametrize(
    ("first_set", "own", "expected"),
    [
        # Near-duplicates are all linked, even to set 0, which lacks a sixth of the shared n-grams.
        ("sequence(-50L, 0L)", 1, {2 * 19_999: 20_000}),
        # Pages with ten unique n-grams are linked only to set 0, which is just their template.
        ("sequence(-60L, -1L)", 10, {2 * 19_999: 1, 2: 19_999}),
    ],
)
def test_large_group_avoids_pairwise_comparison(
    spark, monkeypatch, first_set, own, expected
):
    tiles, original_tiles = [], exact_links._tiles

    def spy_tiles(df):
        tiles.extend(original_tiles(df).groupBy("low", "high").count().collect())
        return original_tiles(df)

    monkeypatch.setattr(exact_links, "_tiles", spy_tiles)
    other_sets = (
        f"concat(sequence(-60L, -1L), sequence(id * {own}, id * {own} + {own} - 1))"
    )
    sets_df = spark.range(20_000).selectExpr(
        "id",
        "0L AS group_id",
        "2L AS copies",
        f"if(id = 0, {first_set}, {other_sets}) AS shingles",
    )
    small_batches = settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    )
    with small_batches, Workspace(spark) as workspace:
        links_df = (
            exact_links.exact_links(sets_df, 0.8, 500, workspace)
            .groupBy("id")
            .sum("links")
        )
        assert dict(links_df.groupBy("sum(links)").count().collect()) == expected
    tile_sizes = [tile["count"] for tile in tiles]
    assert max(tile_sizes) < 600 and sum(tile_sizes) < 20_100


@pytest.mark.parametrize(
    ("tasks", "most_tiles", "largest"), [(2, 3, 1800), (200, 136, 300)]
)
def test_sparse_group_tiling_scales_with_parallelism(
    spark, monkeypatch, tasks, most_tiles, largest
):
    """Each set holds 100 consecutive integers and is linked to sets that start within 11 of it."""
    tiles, original_tiles = [], exact_links._tiles

    def spy_tiles(df):
        tiles.extend(original_tiles(df).groupBy("low", "high").count().collect())
        return original_tiles(df)

    monkeypatch.setattr(exact_links, "_tiles", spy_tiles)
    sets_df = spark.range(1800).selectExpr(
        "id", "0L AS group_id", "1L AS copies", "sequence(id, id + 99) AS shingles"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}), Workspace(
        spark
    ) as workspace:
        links = (
            exact_links.exact_links(sets_df, 0.8, 2048, workspace)
            .groupBy("id")
            .sum("links")
            .collect()
        )
    assert dict(links) == {
        start: min(start, 11) + min(1799 - start, 11) for start in range(1800)
    }
    assert len(tiles) <= most_tiles and max(tile["count"] for tile in tiles) <= largest
