"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from branchwise.errors import SchemaError

# The non-key account columns of a roster row.
ACCOUNT_VALUE_COLUMNS = (
    "sponsor_id",
    "account_key",
    "account_name",
    "badge_title",
    "status",
    "qv",
)
ACCOUNT_FIELDS = (
    "campaign bigint, id bigint, sponsor_id bigint, account_key bigint, account_name string, "
    "badge_title string, status string, qv decimal(18,2)"
)
LINK_FIELDS = "campaign bigint, id bigint, sponsor_id bigint"
LABEL_FIELDS = "topline_id bigint, generation int"

INPUT_SCHEMAS = {
    "accounts": f"row_id bigint, {ACCOUNT_FIELDS}",
    "official_accounts": f"row_id bigint, {LINK_FIELDS}",
    "campaigns": "campaign bigint, campaign_id bigint, starts_on date, ends_on date",
    "campaign_sales": "account_key bigint, yyyycc bigint, qv_dtc decimal(18,2)",
    "account_orders": (
        "order_id bigint, account_key bigint, campaign bigint, channel string, qv decimal(18,2), "
        "ordered_at timestamp, received_at timestamp"
    ),
    "account_changes": (
        f"change_id bigint, op string, {ACCOUNT_FIELDS}, changed_at timestamp, received_at timestamp"
    ),
    "order_returns": "return_order_id bigint, reversed_order_id bigint",
    "account_exports": "line_id bigint, file_name string, raw_line string",
    "report_requests": (
        "request_id bigint, start_id bigint, campaign bigint, campaign_diff int, max_level int"
    ),
}

# Stored types that the Parquet reader converts losslessly to a declared type.
_COMPATIBLE_TYPES = {"int": "bigint", "timestamp_ntz": "timestamp"}


def validate_schema(
    actual_schema: StructType, expected_schema: StructType, name: str
) -> None:
    """Raise ``SchemaError`` listing all missing or mistyped columns. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name.lower())
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif expected not in (actual, _COMPATIBLE_TYPES.get(actual)):
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")


def read_validated_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with schema validation, so missing columns are not silently read as nulls."""
    expected_schema = StructType.fromDDL(schema)
    df = spark.read.parquet(path)
    if df.schema.simpleString() == expected_schema.simpleString():
        return df
    validate_schema(df.schema, expected_schema, path)
    return spark.read.schema(expected_schema).parquet(path)
