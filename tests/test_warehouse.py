"""Tests for fetching sales from embedded databases: Derby over JDBC and SQLite over DB-API."""

import json
import sqlite3
from collections import Counter
from contextlib import closing
from dataclasses import asdict, replace
from decimal import Decimal
from uuid import uuid4

import pytest
from pyspark import TaskContext

from branchwise.errors import SponsorCycleError, TransferError
from branchwise.plans.downlines.level_sales import downline_level_sales
from branchwise.plans.downlines.sales import hierarchical_sales
from branchwise.sources.warehouse import (
    DbApiWarehouse,
    SalesWarehouse,
    copy_sales,
    warehouse_from_file,
)
from tests.meter import metered
from tests.support import row_multiset, make_df, write_tables

IN_RANGE = [
    (5_000_000_001, 201819, Decimal("9999999999999999.99")),
    (5_000_000_001, 201819, Decimal("9999999999999999.99")),
    (None, 201826, Decimal("-0.01")),
    *((key, 201907, None) for key in range(-20, 20)),
]
OUT_OF_RANGE = [(1, 201818, Decimal(1)), (2, 201908, Decimal(2)), (3, None, Decimal(3))]


@pytest.fixture(scope="module")
def warehouse(spark):
    url = "jdbc:derby:memory:warehouse"
    schema = "ACCOUNT_KEY bigint, YYYYCC bigint, QV_DTC decimal(18,2)"
    make_df(spark, schema, IN_RANGE + OUT_OF_RANGE).write.jdbc(
        f"{url};create=true", "sales"
    )
    # Dummy credentials; the embedded database does not authenticate.
    return SalesWarehouse(
        url, "sales", {"user": "APP", "password": "not-a-secret"}, connections=3
    )


@pytest.fixture(scope="module")
def db_api_warehouse(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("sqlite") / "sales.db")
    rows = [
        (*key, None if qv is None else str(qv)) for *key, qv in IN_RANGE + OUT_OF_RANGE
    ]
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(
            "CREATE TABLE sales (account_key INTEGER, yyyycc INTEGER, qv_dtc TEXT)"
        )
        connection.executemany("INSERT INTO sales VALUES (?, ?, ?)", rows)
    return DbApiWarehouse("sqlite3", path, "sales", connections=3)


class RecordingWarehouse:
    """Warehouse spy that counts the rows fetched per account key."""

    def __init__(self, warehouse):
        self._warehouse = warehouse
        self.fetched = Counter()

    def fetch_for(self, accounts_df):
        sales_df = self._warehouse.fetch_for(accounts_df)
        self.fetched += row_multiset(sales_df, "account_key")
        return sales_df


@pytest.fixture(scope="module")
def lines_dir(tmp_path_factory):
    """Write a chain of accounts 600-611 (sales keys 0-11) and a two-node cycle sharing key 15."""
    chain_rows = [(n, 201907, 600 + n, 599 + n, n) for n in range(12)]
    cycle_rows = [(20, 201907, 700, 701, 15), (21, 201907, 701, 700, 15)]
    request_specs = [(1, 600, 2), (2, 600, 3), (3, 601, 1), (4, 700, 2), (5, 609, 0)]
    requests = [
        (request_id, start_id, 201907, 0, depth)
        for request_id, start_id, depth in request_specs
    ]
    data_dir = tmp_path_factory.mktemp("lines")
    return write_tables(
        data_dir, accounts=chain_rows + cycle_rows, report_requests=requests
    )


@pytest.mark.parametrize("kind", ["warehouse", "db_api_warehouse"])
def test_fetch_for_returns_only_matching_rows_exactly_once(
    spark, request, monkeypatch, tmp_path, kind
):
    monkeypatch.setattr("branchwise.sources.key_lists.LIST_KEYS", 3)
    monkeypatch.setattr("branchwise.sources.warehouse.WAVE_KEYS", 7)
    (tmp_path / "warehouse.json").write_text(
        json.dumps(asdict(request.getfixturevalue(kind)))
    )
    source = warehouse_from_file(f"{tmp_path}/warehouse.json")
    keys = [row[:2] for row in IN_RANGE[:13]] * 2 + [(1, 201819), (3, None)]
    accounts_df = make_df(spark, "account_key bigint, campaign bigint", keys)
    assert row_multiset(source.fetch_for(accounts_df)) == Counter(
        IN_RANGE[:2] + IN_RANGE[3:13]
    )
    assert source.fetch_for(accounts_df.limit(0)).isEmpty()


def test_large_key_set_is_fetched_in_small_batches_with_bounded_task_count(
    spark, db_api_warehouse, monkeypatch, tmp_path
):
    class LoggingConnection(sqlite3.Connection):
        def __init__(self, *args, **kwargs):
            super().__init__(*args, **kwargs)
            self.sent = []
            self.set_trace_callback(self.sent.append)

        def close(self):
            entry = [TaskContext.get().taskAttemptId(), len(self.sent)]
            (tmp_path / uuid4().hex).write_text(json.dumps(entry))
            super().close()

    monkeypatch.setattr("branchwise.sources.key_lists.LIST_KEYS", 1)
    source = replace(db_api_warehouse, properties={"factory": LoggingConnection})
    accounts_df = spark.range(-300, 300).selectExpr(
        "id AS account_key", "201907 AS campaign"
    )
    assert row_multiset(source.fetch_for(accounts_df)) == Counter(IN_RANGE[3:])
    task_ids, statement_counts = zip(
        *(json.loads(log.read_text()) for log in tmp_path.iterdir())
    )
    assert sum(statement_counts) == 600
    assert max(statement_counts) <= 60
    assert len(set(task_ids)) == source.connections


def test_fetch_for_pushes_down_key_filter(spark, warehouse):
    single_key_df = make_df(spark, "account_key bigint, campaign bigint", [(7, 201907)])
    with metered(spark) as metrics:
        warehouse.fetch_for(single_key_df)
    assert metrics.rows_read < len(IN_RANGE) / 4


def test_multiple_start_ids_fetch_only_their_downline_sales(
    spark, warehouse, lines_dir
):
    source = RecordingWarehouse(warehouse)
    options = {"start_ids": [600, 601, 608], "max_level": 2, "warehouse": source}
    report = row_multiset(
        hierarchical_sales(spark, lines_dir, **options), "topline_calculated", "id"
    )
    assert report == {
        (start_id, start_id + offset): 1
        for start_id in (600, 601, 608)
        for offset in (0, 1)
    }
    assert source.fetched == {(key,): 1 for key in (0, 1, 2, 8, 9)}


def test_requests_do_not_fetch_sales_beyond_max_depth(
    spark, db_api_warehouse, lines_dir
):
    source = RecordingWarehouse(db_api_warehouse)
    levels_df = downline_level_sales(spark, lines_dir, warehouse=source, strict=True)
    assert row_multiset(levels_df, "request_id", "selling_accounts") == {
        (request_id, 1): depth for request_id, depth in {1: 2, 2: 3, 3: 1, 4: 2}.items()
    }
    assert source.fetched == {(key,): 1 for key in (0, 1, 2, 15)}


def test_explicit_start_ids_aggregate_all_levels_and_report_cycles(spark, lines_dir):
    levels_df = downline_level_sales(spark, lines_dir, start_ids=[609])
    assert row_multiset(levels_df) == {
        (201907, 609, level, 1, 0, 0): 1 for level in (1, 2, 3)
    }
    with pytest.raises(SponsorCycleError, match="700"):
        downline_level_sales(spark, lines_dir, start_ids=[700], strict=True)


def test_partitioned_fetch_has_no_missing_or_duplicate_rows(spark, warehouse, tmp_path):
    copy_sales(spark, warehouse, str(tmp_path), (201818, 201819))
    assert row_multiset(
        copy_sales(spark, warehouse, str(tmp_path), (201819, 201907))
    ) == Counter(IN_RANGE)
    assert spark.read.parquet(str(tmp_path)).count() == len(IN_RANGE) + 1


def test_copy_of_empty_campaign_range_returns_no_rows(spark, warehouse, tmp_path):
    assert copy_sales(spark, warehouse, str(tmp_path), (201701, 201702)).count() == 0


def test_lookup_and_fetch_push_down_predicates(spark, warehouse, capsys):
    sales_df = warehouse.lookup(spark, 5_000_000_001, 201819)
    assert row_multiset(sales_df) == Counter(IN_RANGE[:2])
    sales_df.explain("formatted")
    warehouse.fetch(spark, (201819, 201907)).explain("formatted")
    plans = capsys.readouterr().out
    assert "*EqualTo(ACCOUNT_KEY,5000000001)" in plans
    assert "*LessThanOrEqual(YYYYCC,201907)" in plans


def test_copy_raises_on_row_count_mismatch(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(SalesWarehouse, "count", lambda *_: 99)
    with pytest.raises(TransferError, match="99"):
        copy_sales(spark, warehouse, str(tmp_path), (201819, 201907))


def test_hierarchical_sales_reads_from_warehouse(spark, warehouse, tmp_path):
    (tmp_path / "warehouse.json").write_text(json.dumps(asdict(warehouse)))
    source = warehouse_from_file(f"{tmp_path}/warehouse.json")
    data_dir = write_tables(tmp_path, accounts=[(1, 201819, 600, None, 5_000_000_001)])
    report_df = hierarchical_sales(
        spark, data_dir, start_ids=[600], max_level=1, warehouse=source
    )
    assert row_multiset(report_df, "account_key", "campaign", "qv_dtc") == Counter(
        IN_RANGE[:2]
    )


def test_repr_omits_credentials(warehouse):
    assert "not-a-secret" not in repr(warehouse)
