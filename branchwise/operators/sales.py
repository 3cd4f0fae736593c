"""Joins between accounts and sales facts, which identify an account by its ``account_key``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.functions.amounts import total
from branchwise.operators.fanout import skew_join
from branchwise.operators.joins import lookup

SALES_KEY = ["campaign", "account_key"]


def join_sales(accounts: DataFrame, sales: DataFrame) -> DataFrame:
    """Inner join accounts to their sales rows on ``campaign`` and ``account_key``."""
    return skew_join(accounts, sales, SALES_KEY)


def with_sales_total(accounts: DataFrame, sales: DataFrame) -> DataFrame:
    """Add each account's total ``qv_dtc``, which is null only if it has no sales row."""
    totals = sales.groupBy(*SALES_KEY).agg(total("qv_dtc").alias("qv_dtc"))
    return lookup(accounts, totals, SALES_KEY)


def get_key_owners(accounts: DataFrame, *columns: str) -> DataFrame:
    """Return ``id`` and ``columns`` of the account that each sales key's orders are attributed to.

    If several accounts share a key, the one with the smallest id is used.
    """
    return (
        accounts.filter(F.col("account_key").isNotNull())
        .groupBy(*SALES_KEY)
        .agg(
            F.min("id").alias("id"),
            *(F.min_by(name, "id").alias(name) for name in columns)
        )
    )
