"""Tests for table writes: which partitions they modify and how they recover from failures."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from branchwise.errors import SchemaError
from branchwise.sources import edits, files
from branchwise.sources.catalog import overwrite_table, work_table_name
from branchwise.sources.schemas import read_validated_parquet
from branchwise.sources.tables import PartitionedTable, SortedTextTable, Table
from tests.meter import metered
from tests.support import (
    row_multiset,
    collect_by_id,
    changed_folders,
    data_files,
    make_df,
    settings,
)
from tests.tangle import NAMES

SCHEMA = "campaign bigint, id bigint, value bigint"
ROWS = [(1, 1, 10), (2, 2, 20), (3, 3, 30), (None, 4, 40)]


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = PartitionedTable(spark, f"{tmp_path}/table", SCHEMA)
    partitioned_table.create_once(lambda: make_df(spark, SCHEMA, ROWS))
    return partitioned_table


def add_one(rows):
    return rows.withColumn("value", F.col("value") + 1)


@pytest.mark.parametrize("chosen", [[1, 2], range(-100_000, 3)])
def test_replace_overwrites_or_clears_only_selected_partitions(spark, table, chosen):
    files_before = data_files(table.path)
    table.replace(make_df(spark, SCHEMA, [(1, 5, 50), (3, 6, 60)]), chosen)
    assert collect_by_id(table.read(), "campaign") == {5: 1, 3: 3, 4: None}
    assert changed_folders(files_before, data_files(table.path)) == {
        "campaign=1",
        "campaign=2",
    }


def test_full_replace_removes_all_existing_rows(spark, table):
    table.replace(make_df(spark, SCHEMA, [(2, 5, 50)]))
    assert row_multiset(table.read()) == {(2, 5, 50): 1}


def test_create_once_skips_existing_table(table):
    table.create_once(pytest.fail)
    assert row_multiset(table.read([None, 2])) == {(None, 4, 40): 1, (2, 2, 20): 1}


def test_failed_write_preserves_existing_rows(table):
    failing_df = table.read().withColumn(
        "value", F.when(F.col("id") == 3, F.raise_error("stop"))
    )
    with pytest.raises(PySparkException, match="stop"):
        table.replace(failing_df)
    assert row_multiset(table.read()) == dict.fromkeys(ROWS, 1)


def test_failed_overwrite_preserves_unpartitioned_and_catalog_tables(spark, tmp_path):
    df = make_df(spark, SCHEMA, ROWS)
    table_name = work_table_name(spark, "reloaded", str(tmp_path))
    unpartitioned = Table(spark, f"{tmp_path}/table", SCHEMA)
    for overwrite in (
        unpartitioned.replace,
        lambda new_df: overwrite_table(new_df, table_name),
    ):
        overwrite(df)
        with pytest.raises(PySparkException, match="stop"):
            overwrite(
                spark.range(4).selectExpr("if(id = 3, raise_error('stop'), id) AS id")
            )
    assert (
        row_multiset(unpartitioned.read())
        == row_multiset(spark.table(table_name))
        == dict.fromkeys(ROWS, 1)
    )


def test_rewrite_writes_rows_once_and_backs_up_replaced_rows(spark, table):
    with metered(spark) as metrics:
        table.rewrite(lambda rows: add_one(rows).filter("id <> 2"), [1, 2, 3, 9])
    assert metrics.rows_written == 2 and collect_by_id(table.read(), "value") == {
        1: 11,
        3: 31,
        4: 40,
    }
    assert not data_files(f"{table.path}/_rewrite/rows")
    (backup_dir,) = Path(table.path, "_replaced").iterdir()
    assert collect_by_id(spark.read.parquet(str(backup_dir)), "value") == {
        1: 10,
        2: 20,
        3: 30,
    }
    assert spark.read.parquet(table.path).count() == 3


def test_append_resolves_columns_by_name(spark, table):
    files_before = data_files(table.path)
    table.append(make_df(spark, "id bigint, campaign bigint", [(9, 1)]))
    assert row_multiset(table.read([1])) == {(1, 1, 10): 1, (1, 9, None): 1}
    assert files_before.items() < data_files(table.path).items()
    with pytest.raises(SchemaError, match="colour"):
        table.append(make_df(spark, "id bigint, colour string", []))


def test_rewrite_is_idempotent_per_token(table):
    for token in ("first", "first", "second"):
        table.rewrite(add_one, [1, None], token)
    assert collect_by_id(table.read(), "value") == {1: 12, 2: 20, 3: 30, 4: 42}


@pytest.mark.parametrize("moves_done", range(5))
def test_retry_completes_rewrite_interrupted_during_commit(
    spark, table, monkeypatch, moves_done
):
    original_move, completed_moves = files.move, []

    def move_with_failure(*args):
        if len(completed_moves) < moves_done:
            completed_moves.append(original_move(*args))
        if len(completed_moves) == moves_done:
            raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "move", move_with_failure)
        table.rewrite(add_one, [1, 2], "batch")
    PartitionedTable(spark, table.path, SCHEMA).rewrite(add_one, [1, 2], "batch")
    assert collect_by_id(table.read(), "value") == {1: 11, 2: 21, 3: 30, 4: 40}


def test_move_completes_partially_moved_directory(spark, tmp_path):
    for name in ("old/b", "new/a"):
        files.write_text(spark, f"{tmp_path}/{name}")
    files.move(spark, f"{tmp_path}/old", f"{tmp_path}/new")
    assert data_files(tmp_path).keys() == {"new/a", "new/b"}


def test_updates_rewrite_only_affected_partitions(spark, table):
    files_before = data_files(table.path)
    edits.update_where(table, F.col("value") == 10, {"value": F.lit(0)})
    edits.update_from(
        table, make_df(spark, SCHEMA, [(2, 2, None)]), ["campaign", "id"], ["value"]
    )
    assert collect_by_id(table.read(), "value") == {1: 0, 2: None, 3: 30, 4: 40}
    assert changed_folders(files_before, data_files(table.path)) == {
        "campaign=1",
        "campaign=2",
    }


def test_update_rejects_changes_to_partition_column(table):
    with pytest.raises(SchemaError, match="campaign"):
        edits.update_where(table, F.col("id") == 1, {"campaign": F.lit(7)})


def test_verify_checks_schema_of_selected_partitions_only(spark, table):
    make_df(spark, "id string", [("x",)]).write.parquet(f"{table.path}/campaign=9")
    table.verify([1, 2])
    with pytest.raises(SchemaError, match="id is string, not bigint; value is missing"):
        table.verify(range(1, 10))


def test_int_and_timestamp_ntz_are_read_as_declared_types(spark, tmp_path):
    source_df = spark.sql("SELECT 7 AS id, TIMESTAMP_NTZ '1970-01-01 00:01:00' AS at")
    source_df.write.parquet(f"{tmp_path}/t")
    result_df = read_validated_parquet(
        spark, f"{tmp_path}/t", "id bigint, at timestamp"
    )
    assert collect_by_id(result_df, F.unix_seconds("at")) == {7: 60}


def test_csv_output_is_sorted_and_round_trips_special_characters(spark, tmp_path):
    # Synthetic names covering the characters that tend to break CSV parsing.
    names = [
        f"  {name}"
        for name in [*NAMES, '"', '""', "\\", '\\"', "\ufeff", "\r", "x" * 5000]
    ]
    schema = "campaign bigint, id bigint, name string"
    rows = [(1, n, names[n % len(names)]) for n in range(100, 0, -1)]
    text_table = SortedTextTable(spark, f"{tmp_path}/text", schema, order=["id"])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        text_table.replace(make_df(spark, schema, rows))
    assert row_multiset(text_table.read()) == dict.fromkeys(rows, 1)

    ids = []
    for path in sorted(Path(text_table.path).glob("campaign=1/*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            ids += [int(record["id"]) for record in csv.DictReader(csv_file)]
    assert ids == list(range(1, 101))
