"""Readers for sales facts in an external database, using JDBC or a Python DB-API driver.

Both readers can fetch only the sales of given accounts. The join keys are pushed down to the
database as predicates, so only matching rows are transferred. No write access is required.
"""

import json
import math
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from functools import reduce
from importlib import import_module
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.errors import TransferError
from branchwise.functions.campaigns import in_campaign_range
from branchwise.scratch import spool
from branchwise.sources.key_lists import build_key_predicates
from branchwise.sources.tables import PartitionedTable

SALES_SCHEMA = "account_key bigint, campaign bigint, qv_dtc decimal(18,2)"
# Keys per JDBC read. Spark takes the predicates as an in-memory list, so they are passed in chunks.
WAVE_KEYS = 1_000_000
# Approximate number of statements a Python worker receives at once and runs on one connection.
STATEMENTS_PER_BATCH = 50
FETCH_SIZE = 10_000


@dataclass(frozen=True)
class SalesWarehouse:
    """JDBC reader for the sales table. Spark pushes all filters used here down to the database.

    ``properties`` are JDBC connection properties, such as ``user`` and ``password``.
    ``connections`` tasks read in parallel, each covering a range of the numeric ``split_column``.
    A row number column, if available, partitions more evenly than a sales key, which may be skewed.
    """

    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    split_column: str = "account_key"

    def fetch(self, spark: SparkSession, campaign_range: tuple[int, int]) -> DataFrame:
        """Read the rows in a campaign range in parallel.

        Spark leaves the outer ranges unbounded and adds nulls to the first, so each row is read once.
        """
        bounds_sql = (
            f"MIN({self.split_column}) AS lowest, MAX({self.split_column}) AS highest"
        )
        lower_bound, upper_bound = self._ask(spark, bounds_sql, campaign_range)
        partition_options = {}
        if lower_bound is not None:
            partition_options = {
                "partitionColumn": self.split_column,
                "lowerBound": int(lower_bound),
                "upperBound": int(upper_bound),
                "numPartitions": self.connections,
            }
        df = self._load(spark, dbtable=self.table, **partition_options)
        return _cast_to_sales_schema(df.filter(in_campaign_range(campaign_range)))

    def fetch_for(self, accounts: DataFrame) -> DataFrame:
        """Fetch the rows matching ``accounts`` on ``campaign`` and ``account_key``, once each."""
        spark = accounts.sparkSession
        predicates_df = build_key_predicates(accounts)
        (key_count,) = predicates_df.agg(F.max("last_key")).first()
        settings = {"fetchsize": str(FETCH_SIZE), **self.properties}
        sales_dfs = [spark.createDataFrame([], SALES_SCHEMA).limit(0)]
        for offset in range(0, key_count or 0, WAVE_KEYS):
            chunk_df = predicates_df.filter(
                F.col("last_key").between(offset + 1, offset + WAVE_KEYS)
            )
            if predicates := chunk_df.toArrow()["condition"].to_pylist():
                df = spark.read.jdbc(
                    self.url, self.table, predicates=predicates, properties=settings
                )
                sales_df = _cast_to_sales_schema(
                    df.withColumnRenamed("yyyycc", "campaign")
                )
                sales_dfs.append(spool(sales_df.coalesce(self.connections)))
        return reduce(DataFrame.unionByName, sales_dfs)

    def lookup(self, spark: SparkSession, account_key: int, campaign: int) -> DataFrame:
        """Return the rows for one sales key in one campaign."""
        predicate = (F.col("campaign") == campaign) & (
            F.col("account_key") == account_key
        )
        return _cast_to_sales_schema(
            self._load(spark, dbtable=self.table).filter(predicate)
        )

    def count(self, spark: SparkSession, campaign_range: tuple[int, int]) -> int:
        """Return the row count for a campaign range, computed in the source database."""
        return int(self._ask(spark, "COUNT(*) AS row_count", campaign_range)[0])

    def _ask(
        self, spark: SparkSession, aggregates: str, campaign_range: tuple[int, int]
    ) -> tuple:
        first, last = campaign_range
        query = f"SELECT {aggregates} FROM {self.table} WHERE yyyycc BETWEEN {first:d} AND {last:d}"
        return self._load(spark, query=query).first()

    def _load(self, spark: SparkSession, **options: str | int) -> DataFrame:
        settings = {
            "url": self.url,
            "fetchsize": FETCH_SIZE,
            **self.properties,
            **options,
        }
        df = spark.read.format("jdbc").options(**settings).load()
        return df.withColumnRenamed("yyyycc", "campaign")


@dataclass(frozen=True)
class DbApiWarehouse:
    """Sales table reader that queries from executors through a DB-API ``module`` such as psycopg.

    Keys are split into small partitions. Each of the ``connections`` tasks processes its partitions
    sequentially, calling ``connect(url, **properties)`` for each. Task memory is limited to one
    partition plus the module's connection state, regardless of the total key count. Prefer this
    reader for many millions of keys.
    """

    module: str
    url: str
    table: str
    properties: Mapping[str, object] = field(default_factory=dict, repr=False)
    connections: int = 8

    def fetch_for(self, accounts: DataFrame) -> DataFrame:
        """Fetch the rows matching ``accounts`` on ``campaign`` and ``account_key``, once each."""
        module = self.module
        url = self.url
        properties = dict(self.properties)
        base_query = f"SELECT account_key, yyyycc, qv_dtc FROM {self.table}"

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(
                import_module(module).connect(url, **properties)
            ) as connection:
                cursor = connection.cursor()
                for predicate in (
                    text for batch in batches for text in batch[0].to_pylist()
                ):
                    cursor.execute(f"{base_query} WHERE {predicate}")
                    while rows := cursor.fetchmany(FETCH_SIZE):
                        # Cast to string because DB-API drivers return different numeric types.
                        columns = [
                            pa.array(values).cast(pa.string()) for values in zip(*rows)
                        ]
                        yield pa.record_batch(
                            columns, ["account_key", "campaign", "qv_dtc"]
                        )

        predicates_df = build_key_predicates(accounts).select("condition")
        num_partitions = max(
            self.connections, math.ceil(predicates_df.count() / STATEMENTS_PER_BATCH)
        )
        partitioned_df = predicates_df.repartition(num_partitions)
        raw_df = partitioned_df.mapInArrow(
            fetch_partition, "account_key string, campaign string, qv_dtc string"
        )
        decimal_columns = (F.col(name).cast("decimal(38,2)") for name in raw_df.columns)
        return spool(
            _cast_to_sales_schema(raw_df.select(*decimal_columns)).coalesce(
                self.connections
            )
        )


Warehouse = DbApiWarehouse | SalesWarehouse


def warehouse_from_file(path: str) -> Warehouse:
    """Build a warehouse reader from a JSON config, keeping credentials off the command line."""
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    return (DbApiWarehouse if "module" in settings else SalesWarehouse)(**settings)


def copy_sales(
    spark: SparkSession,
    warehouse: SalesWarehouse,
    path: str,
    campaign_range: tuple[int, int],
) -> DataFrame:
    """Copy a campaign range into the table at ``path`` and return the copied rows.

    The whole range is overwritten and other campaigns are left unchanged. Raises ``TransferError``
    if the source and target row counts differ.
    """
    first, last = campaign_range
    table = PartitionedTable(spark, path, SALES_SCHEMA)
    campaigns = range(first, last + 1)
    table.replace(warehouse.fetch(spark, campaign_range), campaigns)
    copied_df = table.read(campaigns)
    actual = copied_df.count()
    expected = warehouse.count(spark, campaign_range)
    if actual != expected:
        raise TransferError(
            f"stored {actual} sales rows, but {warehouse.table} has {expected}"
        )
    return copied_df


def _cast_to_sales_schema(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("account_key").cast("bigint"),
        F.col("campaign").cast("bigint"),
        F.col("qv_dtc").cast("decimal(18,2)"),
    )
