"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from typing import Any

from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def find_any_entry(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any one directory entry without a full listing, or None if empty."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path)
    return entries.next().getPath().toString() if entries.hasNext() else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def move(spark: SparkSession, folder: str, target: str) -> None:
    """Move a directory of files if it exists, resuming any interrupted move.

    Object stores move files one at a time, so both directories may exist after an interruption.
    """
    (fs, source), (_, destination) = resolve_hadoop_path(
        spark, folder
    ), resolve_hadoop_path(spark, target)
    if not fs.exists(source):
        return
    moves = [(folder, target)]
    if fs.exists(destination):
        moves = [
            (f"{folder}/{name}", f"{target}/{name}")
            for name in list_entry_names(spark, folder)
        ]
    fs.mkdirs(destination.getParent())
    for src, dst in moves:
        if not fs.rename(
            resolve_hadoop_path(spark, src)[1], resolve_hadoop_path(spark, dst)[1]
        ):
            raise OSError(f"could not move {src} to {dst}")


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


def delete_on_exit(spark: SparkSession, folder: str) -> None:
    """Mark a scratch directory that this application just created for deletion on exit."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
