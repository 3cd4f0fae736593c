"""Lookup functions for analysts who use Spark SQL rather than the DataFrame API.

They are SQL UDFs, so Spark rewrites each call as a join instead of running a query per row.
"""

from pyspark.sql import DataFrame


def register_calendar_functions(calendar_df: DataFrame) -> None:
    """Register ``campaign_ordinal(code)`` and ``campaign_code(ordinal, periods)`` in the session.

    ``campaign_code(campaign_ordinal(campaign), -1)`` is the previous campaign. A lookup returns
    null if no period matches, and fails the query if more than one does.
    """
    calendar_df.createOrReplaceTempView("branchwise_calendar")
    calendar_df.sparkSession.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION campaign_ordinal(code BIGINT) RETURNS BIGINT
        RETURN SELECT campaign_id FROM branchwise_calendar WHERE campaign = code
    """)
    calendar_df.sparkSession.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION campaign_code(ordinal BIGINT, periods BIGINT DEFAULT 0)
        RETURNS BIGINT
        RETURN SELECT campaign FROM branchwise_calendar WHERE campaign_id = ordinal + periods
    """)


def register_generation_count(labelled_df: DataFrame) -> None:
    """Register ``generation_count(generation, code)`` to count labelled accounts (0 if none)."""
    labelled_df.select("campaign", "generation").createOrReplaceTempView(
        "branchwise_generations"
    )
    labelled_df.sparkSession.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION generation_count(depth INT, code BIGINT) RETURNS BIGINT
        RETURN SELECT count(*) FROM branchwise_generations
        WHERE campaign = code AND generation = depth
    """)
