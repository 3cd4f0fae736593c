"""Test dropping, truncating and overwriting work tables by name."""

import uuid
from pathlib import Path
from urllib.parse import urlparse

import pytest

from branchwise import drop_if_exists, truncate_if_exists
from branchwise.sources.catalog import create_work_database, overwrite_table


@pytest.fixture
def database(spark):
    """Create a database with the table ``work`` and the view ``shown``, and return its name."""
    name = f"test_{uuid.uuid4().hex}"
    create_work_database(spark, name)
    overwrite_table(spark.range(3), f"{name}.work")
    spark.sql(f"CREATE VIEW {name}.shown AS SELECT * FROM {name}.work")
    return name


def test_drop_removes_table_and_data_files(spark, database):
    paths = [
        Path(urlparse(uri).path) for uri in spark.table(f"{database}.work").inputFiles()
    ]
    assert drop_if_exists(spark, f"{database}.WORK")
    assert not drop_if_exists(spark, f"{database}.work")
    assert paths and not any(path.exists() for path in paths)


def test_truncate_preserves_schema_and_allows_appends(spark, database):
    assert truncate_if_exists(spark, f"{database}.Work")
    assert spark.table(f"{database}.work").dtypes == [("id", "bigint")]
    spark.range(1).write.mode("append").saveAsTable(f"{database}.work")
    assert spark.table(f"{database}.shown").count() == 1


def test_overwrite_replaces_existing_rows(spark, database):
    assert [
        row.id
        for row in overwrite_table(spark.range(7, 8), f"{database}.work").collect()
    ] == [7]


@pytest.mark.parametrize("request_for", [drop_if_exists, truncate_if_exists])
def test_ignores_views_unknown_tables_and_sql_injection(spark, database, request_for):
    spark.range(2).createOrReplaceTempView("passing_view")
    # Includes synthetic SQL injection attempts and malformed identifiers.
    names = [
        "shown",
        "missing",
        "work PURGE",
        "work; DROP TABLE work",
        "work`--",
        "work.work",
        "*",
    ]
    for name in [
        *(f"{database}.{name}" for name in names),
        "passing_view",
        "nowhere.work",
        "",
    ]:
        assert not request_for(spark, name)
    assert spark.table(f"{database}.shown").count() == 3
    assert spark.table("passing_view").count() == 2
