"""Sharding matches jump consistent hash, moves rows only to new shards and has contiguous slots."""

import random
import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from branchwise.llm import queries
from branchwise.llm.sharding import MULTIPLIER, assign_shards, jump_hash, get_shard_id
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, edge_case_rows
from tests.support import get_physical_plan


def reference_jump_hash(key, num_shards):
    shard, next_shard = 0, 0
    while next_shard < num_shards:
        key = (key * MULTIPLIER + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    shard_counts = [1, 2, 40, 1000, 2**31 - 1]
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long")
    actual = keys_df.select(
        "key", *(jump_hash(F.col("key"), n) for n in shard_counts)
    ).collect()
    assert actual == [
        (key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys
    ]


def test_adding_a_shard_moves_a_proportional_share_of_rows(spark):
    assignments_df = spark.range(41_000).select(
        get_shard_id("id", 40).alias("old"), get_shard_id("id", 41).alias("new")
    )
    ((target_shard, num_moved),) = (
        assignments_df.filter("old <> new").groupBy("new").count().collect()
    )
    assert target_shard == 40 and 850 < num_moved < 1150


def test_edge_case_rows_preserve_columns_and_get_contiguous_slots(spark):
    docs_df = documents(spark, edge_case_rows()).withColumns(
        {"shard": F.lit("old"), "a.b": F.lit(1)}
    )
    rows = assign_shards(docs_df, 3).collect()
    assert sorted(repr(row[:2]) for row in rows) == sorted(map(repr, edge_case_rows()))
    assert list(rows[0].asDict()) == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "a.b",
        "shard",
        "slot",
    ]
    assert_contiguous_slots(rows)
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_hot_key_maps_to_single_shard(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, null, id) AS source"
    )
    rows = assign_shards(docs_df, 5, key="source").collect()
    assert len({row.shard for row in rows if row.source is None}) == 1
    assert_contiguous_slots(rows)


def test_report_assigns_shards_without_python_udfs(spark, small_dir):
    report_df = queries.shard_assignment(spark, small_dir)
    assert not re.search("Python|Arrow|SinglePartition", get_physical_plan(report_df))
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    content_by_id = {doc["doc_id"]: (doc["text"] or "").encode() for doc in docs}
    rows = report_df.collect()
    assert {row[:4] for row in rows} == {
        (doc_id, len(content) + 16, zlib.crc32(content), "key")
        for doc_id, content in content_by_id.items()
    }
    assert all(
        row.grown_shard in (row.shard, 40) and 0 <= row.shard < 40 for row in rows
    )
    assert_contiguous_slots(rows)
