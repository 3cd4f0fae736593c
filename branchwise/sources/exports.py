"""Parser for the roster text export: one account per line, pipe-delimited and unquoted."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS, has_key
from branchwise.operators.calendar import Calendar
from branchwise.operators.joins import lookup
from branchwise.sources.schemas import ACCOUNT_FIELDS

LOADED = "loaded"

# Valid text formats for each numeric type. A cast alone would also accept signs, exponents and
# extra decimal places, and silently change the value.
_NUMBER_PATTERNS = {
    "bigint": r"\A[0-9]{1,18}\z",
    "decimal(18,2)": r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z",
}


def parse_export(lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Parse export lines, adding an ``outcome`` and, for valid lines, the typed roster fields.

    An invalid line's outcome names the first failed check. If an account has several valid lines,
    the last is marked ``loaded`` and the others ``superseded``.
    """
    schema = StructType.fromDDL(ACCOUNT_FIELDS)
    validated_df = _validate_lines(lines, schema, calendar)
    is_valid = F.col("outcome") == LOADED
    duplicate_keys = (
        validated_df.filter(is_valid)
        .groupBy(*ACCOUNT_KEY_COLUMNS)
        .agg(F.max("line_id").alias("last_line_id"), F.count("*").alias("line_count"))
        .filter(F.col("line_count") > 1)
    )
    is_superseded = is_valid & (F.col("line_id") < F.col("last_line_id"))
    return (
        lookup(validated_df, duplicate_keys, ACCOUNT_KEY_COLUMNS)
        .withColumn(
            "outcome", F.when(is_superseded, "superseded").otherwise(F.col("outcome"))
        )
        .select(
            *lines.columns,
            "outcome",
            *(F.when(is_valid, F.col(name)).alias(name) for name in schema.names),
        )
    )


def _validate_lines(
    lines: DataFrame, schema: StructType, calendar: Calendar
) -> DataFrame:
    """Cast each line's fields to the schema and apply row-level validation."""
    line = F.col("raw_line")
    raw_values = [_field_text(position, field) for position, field in enumerate(schema)]
    malformed_flags = (
        ~raw.rlike(pattern)
        for raw, field in zip(raw_values, schema)
        if (pattern := _number_pattern(field))
    )
    typed_df = lines.withColumn("fields", F.split(line, r"\|")).select(
        *lines.columns,
        F.size("fields").alias("field_count"),
        reduce(or_, malformed_flags).alias("malformed"),
        *(
            raw.try_cast(field.dataType).alias(field.name)
            for raw, field in zip(raw_values, schema)
        ),
    )
    return calendar.with_ordinal(typed_df).withColumn(
        "outcome",
        F.when(line.isNull() | (line == ""), "blank")
        .when(F.col("field_count") != len(schema), "field_count")
        .when(line.startswith("campaign|"), "header")
        .when(F.col("malformed"), "bad_number")
        .when(~has_key(), "missing_key")
        .when(F.col("campaign_id").isNull(), "unknown_campaign")
        .otherwise(LOADED),
    )


def _field_text(position: int, field: StructField) -> Column:
    text = F.get("fields", position)
    return F.nullif(F.trim(text) if _number_pattern(field) else text, F.lit(""))


def _number_pattern(field: StructField) -> str | None:
    return _NUMBER_PATTERNS.get(field.dataType.simpleString())
