"""Readers that load a data directory's input tables and prepare them for jobs."""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession

from branchwise.operators.calendar import Calendar
from branchwise.operators.roster import current_rows, project_roster
from branchwise.session import run_concurrently
from branchwise.sources.schemas import INPUT_SCHEMAS, read_validated_parquet


class Inputs:
    """Reads ``<data_dir>/<table>.parquet``, validating each table's schema once."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._data_dir = data_dir
        self._tables: dict[str, DataFrame] = {}

    def require(self, *names: str) -> None:
        """Validate tables concurrently, so that a job fails before writing any output."""
        run_concurrently(self.spark, *(partial(self.table, name) for name in names))

    def table(self, name: str) -> DataFrame:
        """Return the raw, unfiltered table."""
        if name not in self._tables:
            path = f"{self._data_dir}/{name}.parquet"
            self._tables[name] = read_validated_parquet(
                self.spark, path, INPUT_SCHEMAS[name]
            )
        return self._tables[name]

    def roster(self, *columns: Column | str, where: Column | None = None) -> DataFrame:
        """Select ``row_id``, the key columns and ``columns`` from the raw working roster.

        ``where`` is applied before deduplication, so it must reference only key columns.
        """
        df = project_roster(self.table("accounts"), *columns)
        return df if where is None else df.filter(where)

    def accounts(
        self, *columns: Column | str, where: Column | None = None
    ) -> DataFrame:
        """Return :meth:`roster` with superseded rows removed."""
        return current_rows(self.roster(*columns, where=where))

    def register(self, where: Column | None = None) -> DataFrame:
        """Return the official account register before deduplication."""
        df = self.table("official_accounts")
        return df if where is None else df.filter(where)

    def official_accounts(self, where: Column | None = None) -> DataFrame:
        """Return :meth:`register` with superseded rows removed."""
        return current_rows(self.register(where))

    def sales(self, where: Column | None = None) -> DataFrame:
        """Return the sales facts, renaming ``yyyycc`` to ``campaign`` to match the other tables."""
        df = self.table("campaign_sales").withColumnRenamed("yyyycc", "campaign")
        return df if where is None else df.filter(where)

    @cached_property
    def calendar(self) -> Calendar:
        return Calendar(self.table("campaigns"))
