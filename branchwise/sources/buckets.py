"""A roster table bucketed by account id, colocating all campaigns of an account in one bucket."""

from pyspark.sql import DataFrame, SparkSession

from branchwise.errors import SchemaError
from branchwise.operators.roster import current_rows, require_unique_keys
from branchwise.sources import files
from branchwise.sources.catalog import work_table_name
from branchwise.sources.schemas import ACCOUNT_FIELDS


class BucketedRoster:
    """Current roster rows, partitioned by campaign and bucketed by id with one file per bucket.

    Loading a campaign shuffles its rows. After that, tracking accounts across periods needs no
    shuffle, campaign filters use partition pruning, and id filters use bucket pruning.

    ``buckets`` defaults to the session's shuffle partition count and is fixed when the path is
    first used. The table is registered in the catalog because Spark requires that for bucketing.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        path = files.qualified(spark, path)
        stored_buckets = files.read_text(spark, f"{path}/_buckets")
        self.buckets = int(
            stored_buckets or buckets or spark.conf.get("spark.sql.shuffle.partitions")
        )
        if buckets not in (None, self.buckets):
            raise SchemaError(f"{path} has {self.buckets} buckets, not {buckets}")
        if not stored_buckets:
            files.write_text(spark, f"{path}/_buckets", str(self.buckets))
        self._spark = spark
        self.name = work_table_name(spark, "roster", path)
        spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({ACCOUNT_FIELDS}) USING parquet
            OPTIONS (partitionOverwriteMode 'dynamic')
            PARTITIONED BY (campaign)
            CLUSTERED BY (id) SORTED BY (id) INTO {self.buckets} BUCKETS
            LOCATION :path
            """,
            {"name": self.name, "path": path},
        )
        spark.catalog.recoverPartitions(self.name)

    def load(self, roster: DataFrame) -> None:
        """Overwrite only the campaign partitions for which ``roster`` has accounts."""
        require_unique_keys(roster)
        accounts = current_rows(roster).to(self.read().schema)
        accounts.repartition(self.buckets, "id").write.insertInto(
            self.name, overwrite=True
        )

    def read(self) -> DataFrame:
        return self._spark.table(self.name)
