"""Read access to any streaming job's result table, even while the job is running."""

from pyspark.sql import DataFrame, SparkSession

from branchwise.sources import files
from branchwise.streaming import desk, returns, roster, signups, silences, volumes

_ALL_RESULTS = (
    volumes.CAMPAIGN_VOLUME,
    volumes.TOPLINE_DAILY,
    volumes.UPLINE_CREDIT,
    roster.ROSTER,
    roster.LABELLED,
    desk.FIRST_ORDERS,
    silences.ALERTS,
    signups.SIGNUPS,
    returns.RETURNS,
)

RESULTS = {f"stream_{result.job}": result for result in _ALL_RESULTS}


def read_stream_table(spark: SparkSession, job: str, output_dir: str) -> DataFrame:
    """Read a streaming job's result table from ``output_dir`` as of its last committed batch.

    The result stays readable for at least one more batch; compaction may then reuse a directory.
    """
    if job not in RESULTS:
        raise ValueError(f"{job} is none of {', '.join(RESULTS)}")
    if not files.exists(spark, f"{output_dir}/{RESULTS[job].job}"):
        raise FileNotFoundError(f"{job} has not run in {output_dir}")
    return RESULTS[job].read(spark, output_dir)
