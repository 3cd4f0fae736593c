"""Load roster rows into tables and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.functions.campaigns import Campaigns, in_campaigns
from branchwise.inputs import Inputs
from branchwise.rules import REPORT_RANGE
from branchwise.scratch import new_scratch_path, materialize
from branchwise.session import run_concurrently
from branchwise.sources.catalog import overwrite_table, work_table_name
from branchwise.sources.exports import LOADED, parse_export
from branchwise.sources.schemas import ACCOUNT_VALUE_COLUMNS, INPUT_SCHEMAS, LINK_FIELDS
from branchwise.sources.tables import PartitionedTable, Table


def campaign_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    campaign: int | None = None,
    campaign_range: tuple[int, int] = REPORT_RANGE,
) -> DataFrame:
    """Read ``campaign`` if given, otherwise ``campaign_range``, from the partitioned raw roster.

    The first run on an output directory writes all roster rows unchanged. Only the selected
    campaigns' files are opened, and they are validated against the declared schema.
    """
    output_dir = output_dir or new_scratch_path(spark, "raw-roster")
    roster_table = _raw_roster_table(spark, output_dir)
    roster_table.create_once(lambda: Inputs(spark, data_dir).table("accounts"))
    first, last = campaign_range if campaign is None else (campaign, campaign)
    campaign_codes = range(first, last + 1)
    roster_table.verify(campaign_codes)
    return roster_table.read(campaign_codes)


def account_export_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the text export into the raw roster and return the outcome of each line.

    Valid lines overwrite their campaign partitions, with the line number as ``row_id``. Rejected
    lines are written to ``export_quarantine``. The load is idempotent for both tables.
    """
    output_dir = output_dir or new_scratch_path(spark, "export-load")
    inputs = Inputs(spark, data_dir)
    lines = inputs.table("account_exports")
    parsed = materialize(parse_export(lines, inputs.calendar))
    is_valid = F.col("outcome") == LOADED
    valid = parsed.filter(is_valid).select(
        F.col("line_id").alias("row_id"), *ACCOUNT_KEY_COLUMNS, *ACCOUNT_VALUE_COLUMNS
    )
    rejected = parsed.filter(~is_valid).select(*lines.columns, "outcome")
    quarantine_table = Table(spark, f"{output_dir}/export_quarantine", rejected.schema)
    run_concurrently(
        spark,
        lambda: _raw_roster_table(spark, output_dir).replace_held(valid),
        lambda: quarantine_table.append_missing(rejected, rejected.columns),
    )
    return parsed.drop("file_name", "raw_line")


def insert_select(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append the accounts that exist only in the official register to the stored roster.

    The append is idempotent and never rewrites existing files. Returns the full table.
    """
    output_dir = output_dir or new_scratch_path(spark, "combined-roster")
    inputs = Inputs(spark, data_dir)
    working_accounts = inputs.accounts("sponsor_id", "badge_title").withColumn(
        "origin", F.lit("working")
    )
    official_accounts = inputs.official_accounts().select(
        "sponsor_id", F.lit("official").alias("origin"), "id", "campaign"
    )
    schema = f"{LINK_FIELDS}, badge_title string, origin string"
    roster_table = PartitionedTable(spark, f"{output_dir}/combined_roster", schema)
    roster_table.create_once(lambda: working_accounts)
    roster_table.append_missing(official_accounts, ACCOUNT_KEY_COLUMNS)
    return roster_table.read()


def table_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str | None = None,
    campaigns: Campaigns = None,
) -> DataFrame:
    """Overwrite a catalog table with the roster's current rows so analysts can query them in SQL.

    All existing rows are replaced. ``table`` defaults to a work table scoped to ``data_dir``.
    """
    accounts = Inputs(spark, data_dir).accounts(
        *ACCOUNT_VALUE_COLUMNS, where=in_campaigns(campaigns)
    )
    return overwrite_table(
        accounts, table or work_table_name(spark, "current_accounts", owner=data_dir)
    )


def _raw_roster_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    return PartitionedTable(
        spark, f"{output_dir}/raw_roster", INPUT_SCHEMAS["accounts"]
    )
