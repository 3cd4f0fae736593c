"""Persistent tracking of completed steps, so that an interrupted job can resume."""

from pyspark.sql import SparkSession

from branchwise.sources import files


class ProgressTracker:
    """Track each completed step with a marker file, written after the step's output is saved."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def finished(self) -> set[str]:
        return set(files.list_entry_names(self._spark, self._folder))

    def record(self, step: str, note: str = "") -> None:
        files.write_text(self._spark, f"{self._folder}/{step}", note)

    def note(self, step: str) -> str:
        """Return the note recorded for a step, or an empty string if it has not completed."""
        return files.read_text(self._spark, f"{self._folder}/{step}")
