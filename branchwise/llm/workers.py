"""Session setup and helpers for running this package's Python code on executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.scratch import new_scratch_path
from branchwise.sources import files

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_LIBRARY_DIR = Path(__file__).parents[1]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size if it is not already set."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    context = spark.sparkContext
    # If the library is not a directory, it is in an archive that spark-submit already distributed.
    if context not in _prepared_contexts and _LIBRARY_DIR.is_dir():
        archive = f"{new_scratch_path(spark, 'library')}.zip"
        files.write_bytes(spark, archive, _zip_library())
        files.delete_on_exit(spark, archive)
        context.addPyFile(archive)
        _prepared_contexts.add(context)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the session, then apply ``func`` with ``mapInArrow``."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def sanitised_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitised ``text`` with the types that operators expect."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitised_text().alias("text")
    )


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_LIBRARY_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_LIBRARY_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
