"""Helpers for managing work tables in the Spark catalog.

Names are case-insensitive and take the form ``table`` or ``database.table``. Each part is quoted
and the name is bound with ``IDENTIFIER`` to prevent SQL injection.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from branchwise.scratch import new_scratch_path, spool

WORK_DATABASE = "branchwise_work"


def create_work_database(spark: SparkSession, name: str = WORK_DATABASE) -> None:
    """Create a database in the shared scratch directory if it does not exist."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
        {
            "name": _quote_table_name(name),
            "folder": new_scratch_path(spark, "database"),
        },
    )


def work_table_name(spark: SparkSession, prefix: str, owner: str) -> str:
    """Return a deterministic table name in the work database for ``owner``, such as a path."""
    create_work_database(spark)
    return f"{WORK_DATABASE}.{prefix}_{hashlib.sha256(owner.encode()).hexdigest()[:12]}"


def table_exists(spark: SparkSession, name: str) -> bool:
    """Return whether a table with this name exists, excluding views."""
    quoted_name = _quote_table_name(name)
    if not spark.catalog.tableExists(quoted_name):
        return False
    table = spark.catalog.getTable(quoted_name)
    return not table.isTemporary and table.tableType != "VIEW"


def drop_if_exists(spark: SparkSession, name: str) -> bool:
    """Drop a table and return whether it existed. Views and unknown names are ignored."""
    return _run_on_table(spark, "DROP TABLE IF EXISTS IDENTIFIER(:name)", name)


def truncate_if_exists(spark: SparkSession, name: str) -> bool:
    """Truncate a table, keeping its schema, and return whether it existed.

    Views and unknown names are ignored. Spark does not allow truncating an external table.
    """
    return _run_on_table(spark, "TRUNCATE TABLE IDENTIFIER(:name)", name)


def overwrite_table(df: DataFrame, name: str) -> DataFrame:
    """Create or overwrite a table with ``df`` and read it back.

    The new rows are fully materialized before the existing data is deleted.
    """
    if table_exists(df.sparkSession, name):
        df = spool(df)
    df.write.format("parquet").mode("overwrite").saveAsTable(_quote_table_name(name))
    return df.sparkSession.table(_quote_table_name(name))


def _run_on_table(spark: SparkSession, statement: str, name: str) -> bool:
    exists = table_exists(spark, name)
    if exists:
        spark.sql(statement, {"name": _quote_table_name(name)})
    return exists


def _quote_table_name(name: str) -> str:
    return ".".join(
        f"`{part}`" for part in name.lower().replace("`", "``").split(".", 1)
    )
