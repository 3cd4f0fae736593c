"""Result tables stored as Parquet directories, with a declared schema and one writer at a time."""

import json
import time
import uuid
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from branchwise.errors import SchemaError
from branchwise.operators.joins import anti_join
from branchwise.operators.ordered import global_sort
from branchwise.scratch import spool
from branchwise.session import run_concurrently
from branchwise.sources import files
from branchwise.sources.schemas import validate_schema

# Partition column values. None represents the null partition.
Partitions = Collection[int | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """An unpartitioned table stored in a single directory."""

    file_format = "parquet"
    file_options: dict[str, str] = {}

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if nothing has been written yet."""
        return self._load([self.path] if files.exists(self.spark, self.path) else [])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table, materializing the new rows before deleting the existing data."""
        self._overwrite(spool(df) if files.exists(self.spark, self.path) else df)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. Columns are matched by name, and missing columns are null."""
        self._writer(df).mode("append").save(self.path)

    def append_missing(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append only the rows whose key is not yet in the table, so retries are idempotent."""
        self.append(anti_join(df, self.read(), key))

    def _overwrite(self, df: DataFrame) -> None:
        self._writer(df).mode("overwrite").save(self.path)

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            nulls = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(1).select(*nulls).limit(0)
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        df = reader.options(basePath=self.path, **self.file_options).load(paths)
        return df.select(*self.schema.names)

    def _conform(self, df: DataFrame) -> DataFrame:
        known_columns = {name.lower() for name in self.schema.names}
        if unknown_columns := [
            name for name in df.columns if name.lower() not in known_columns
        ]:
            raise SchemaError(f"{self.path} has no column {', '.join(unknown_columns)}")
        return df.to(self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self._file_writer(self._conform(df))

    def _file_writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).options(**self.file_options)


class PartitionedTable(Table):
    """A table partitioned by an integer column, ``campaign`` by default.

    Writes use Spark's dynamic partition overwrite: a partition is replaced only after all tasks
    have succeeded, and other partitions are never modified. Each file is sorted by ``order``, so
    filters on those columns can skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        by: str = "campaign",
        order: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self.by, self._order = by, order
        self._staged = f"{path}/_rewrite/rows"
        self._staged_note = f"{path}/_rewrite/staged"
        self._published_note = f"{path}/_rewrite/published"

    def partitions(self) -> set[int | None]:
        """Return the values of the existing partition directories."""
        entries = (
            name.partition("=")
            for name in files.list_entry_names(self.spark, self.path)
        )
        values = (value for column, _, value in entries if column == self.by)
        return {None if value == _NULL_PARTITION else int(value) for value in values}

    def partitions_of(self, df: DataFrame) -> set[int | None]:
        """Return the distinct partition values in ``df``."""
        return {value for (value,) in df.select(self.by).distinct().collect()}

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in any others."""
        return self._load(self._folders(partitions))

    def verify(self, partitions: Partitions | None = None) -> None:
        """Raise ``SchemaError`` if a partition has a missing or mistyped column."""
        expected_schema = StructType(
            [field for field in self.schema if field.name != self.by]
        )

        def validate(path: str) -> None:
            validate_schema(self.spark.read.parquet(path).schema, expected_schema, path)

        run_concurrently(
            self.spark, *(partial(validate, path) for path in self._folders(partitions))
        )

    def create_once(self, build_initial_df: Callable[[], DataFrame]) -> None:
        """Initialize the table from ``build_initial_df()``, unless a previous run completed it."""
        marker = f"{self.path}/_created"
        if not files.exists(self.spark, marker):
            self.replace_held(build_initial_df())
            files.write_text(self.spark, marker)

    def replace(self, df: DataFrame, partitions: Partitions | None = None) -> None:
        """Overwrite the given partitions (the whole table by default) with ``df``.

        Target partitions with no rows in ``df`` are emptied. Rows in other partitions are ignored.
        """
        self.recover()
        self._exchange(df, partitions)

    def replace_held(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self.recover()
        self._overwrite(df)

    def append(self, df: DataFrame) -> None:
        self.recover()
        super().append(df)

    def append_missing(self, df: DataFrame, key: Sequence[str]) -> None:
        self.recover()
        super().append_missing(df, key)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Partitions,
        token: str | None = None,
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their rows.

        The result is written once to a staging directory, then published by renaming directories.
        A failure during staging leaves the table unchanged; an interrupted publish is completed by
        the next write. For idempotency, a retry with the latest rewrite's ``token`` is skipped.
        Old partitions are archived in ``_replaced/<time>-<id>``; the table owner must expire them.
        """
        self.recover()
        if not partitions or token == files.read_text(self.spark, self._published_note):
            return
        writer = self._writer(
            transform(self.read(partitions)).filter(self._falls_in(partitions))
        )
        writer.option("partitionOverwriteMode", "static").mode("overwrite").save(
            self._staged
        )
        version = f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex}"
        manifest = {
            "token": token or version,
            "version": version,
            "partitions": list(partitions),
        }
        files.write_text(self.spark, self._staged_note, json.dumps(manifest))
        self.recover()

    def recover(self) -> None:
        """Publish any rewrite that is fully staged but not yet marked as published."""
        try:
            manifest = json.loads(files.read_text(self.spark, self._staged_note))
        except json.JSONDecodeError:
            return
        if files.read_text(self.spark, self._published_note) != manifest["token"]:
            for partition in manifest["partitions"]:
                self._publish(
                    self._name_of(partition),
                    f"{self.path}/_replaced/{manifest['version']}",
                )
            files.write_text(self.spark, self._published_note, manifest["token"])

    def _publish(self, name: str, archive_dir: str) -> None:
        """Swap in a staged partition. The marker prevents a retry from archiving the new data."""
        marker = f"{archive_dir}/_kept-{name.partition('=')[2]}"
        if not files.exists(self.spark, marker):
            files.move(self.spark, f"{self.path}/{name}", f"{archive_dir}/{name}")
            files.write_text(self.spark, marker)
        files.move(self.spark, f"{self._staged}/{name}", f"{self.path}/{name}")

    def _exchange(self, df: DataFrame, partitions: Partitions | None) -> None:
        old_files = {
            path: files.find_any_entry(self.spark, path)
            for path in self._folders(partitions)
        }
        self._overwrite(
            df if partitions is None else df.filter(self._falls_in(partitions))
        )
        # Dynamic overwrite skips partitions that receive no rows, so clear their stale files.
        for directory, old_file in old_files.items():
            if old_file and files.exists(self.spark, old_file):
                self._file_writer(self._load([]).drop(self.by)).mode("overwrite").save(
                    directory
                )

    def _falls_in(self, partitions: Partitions) -> Column:
        if isinstance(partitions, range) and partitions.step == 1:
            return F.col(self.by).between(partitions.start, partitions.stop - 1)
        predicate = F.col(self.by).isin(
            [value for value in partitions if value is not None]
        )
        return predicate | F.col(self.by).isNull() if None in partitions else predicate

    def _name_of(self, partition: int | None) -> str:
        return f"{self.by}={_NULL_PARTITION if partition is None else partition}"

    def _folders(self, partitions: Partitions | None) -> list[str]:
        return sorted(
            f"{self.path}/{self._name_of(value)}"
            for value in self.partitions()
            if partitions is None or value in partitions
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = self._file_writer(self._arrange(self._conform(df)))
        return writer.partitionBy(self.by).option("partitionOverwriteMode", "dynamic")

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance so small partitions get one file each and large ones are split across tasks."""
        rebalanced_df = df.hint("rebalance", self.by)
        return (
            rebalanced_df.sortWithinPartitions(self.by, *self._order)
            if self._order
            else rebalanced_df
        )


class SortedTextTable(PartitionedTable):
    """A sorted CSV table with headers, for consumers that do not use Spark.

    Reading a campaign partition's files in name order yields rows sorted by ``order``. All values
    are quoted, so whitespace, quotes, delimiters and line breaks survive a round trip.
    """

    file_format = "csv"
    file_options = {
        "header": "true",
        "encoding": "UTF-8",
        "lineSep": "\n",
        "escape": '"',
        "quoteAll": "true",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        order: Sequence[str],
    ) -> None:
        super().__init__(spark, path, schema, order=order)

    def _arrange(self, df: DataFrame) -> DataFrame:
        return global_sort(df, self.by, *self._order)
