"""Reports match their reference SQL and handle null and empty text consistently."""

import zlib
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F

from branchwise.llm import bpe, queries
from branchwise.llm.report_sql import REPEATED_WORDS_SQL, SIMILAR_DOCUMENTS_SQL
from branchwise.llm.substrings import remove_repeats
from branchwise.llm.token_counts import count_tokens
from tests.support import row_multiset, check_concurrently

EMPTY_SHA256 = sha256(b"").hexdigest()

EXPECTED = {
    queries.token_counts: {"n_bytes": 0, "n_tokens": 0, "over_limit": False},
    queries.jaccard_join: {"class_id": 1, "n_links": 1, "n_copies": 1},
    queries.quality_scores: {"score": 0.5, "predicted": 1},
    queries.license_scan: {"category": "none"},
    queries.token_files: {"n_tokens": 1, "ids_crc32": zlib.crc32(bytes(4))},
    queries.benchmark_contamination: {"contaminated": False},
    queries.shard_assignment: {"size": 16, "text_crc32": 0},
    queries.substring_dedup: {
        "n_words": 0,
        "n_removed": 0,
        "kept_sha256": EMPTY_SHA256,
    },
    queries.bpe_round_trip: {
        "n_tokens": 0,
        "ids_sha256": EMPTY_SHA256,
        "decoded_sha256": EMPTY_SHA256,
    },
    queries.rank_bpe_round_trip: {
        "n_tokens": 0,
        "ids_sha256": EMPTY_SHA256,
        "decoded_sha256": EMPTY_SHA256,
    },
}


def test_null_text_is_treated_as_empty(spark, tmp_path):
    tables = {
        "documents": ([(1, None), (2, "")], "doc_id long, text string"),
        "labels": ([(1, None)], "doc_id long, quality int"),
        "benchmark": ([(None, None)], "item_id long, text string"),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(f"{tmp_path}/{name}.parquet")

    def check_report(report):
        expected = EXPECTED[report]
        assert row_multiset(report(spark, str(tmp_path)), *expected) == {
            tuple(expected.values()): 2
        }

    check_concurrently(check_report, *EXPECTED)


def test_output_columns_overwrite_existing_columns(spark):
    expected = {
        count_tokens: {"n_tokens": 2},
        remove_repeats: {"n_words": 2, "n_removed": 0, "removed": []},
        bpe.decode: {"text": "!"},
    }
    docs_df = spark.sql("SELECT 1L AS doc_id, 'two words' AS text, array(0) AS ids")

    def check_operator(operator):
        input_df = docs_df.withColumns(
            dict.fromkeys(expected[operator], F.lit("earlier"))
        )
        assert (
            operator(input_df).first().asDict()
            == input_df.first().asDict() | expected[operator]
        )

    check_concurrently(check_operator, *expected)


@pytest.mark.parametrize(
    ("report", "sql", "finding"),
    [
        (queries.substring_dedup, REPEATED_WORDS_SQL, "n_removed"),
        (queries.jaccard_join, SIMILAR_DOCUMENTS_SQL, "n_links"),
    ],
    ids=["repeated_words", "similar_documents"],
)
def test_report_matches_reference_sql(spark, small_dir, report, sql, finding):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(sql).df().sort_values("doc_id").to_dict("records")
    actual = report(spark, small_dir).toArrow().sort_by("doc_id").to_pylist()
    assert actual == expected and any(row[finding] for row in actual)
