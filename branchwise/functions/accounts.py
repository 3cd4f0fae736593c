"""Predicates on roster rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from branchwise.rules import HOUSE_MAX_ID, QUALIFYING_STATUSES

ACCOUNT_KEY_COLUMNS = ["campaign", "id"]


def has_key() -> Column:
    """Check that both ``campaign`` and ``id`` are non-null."""
    return F.col("campaign").isNotNull() & F.col("id").isNotNull()


def is_root(house_max_id: int = HOUSE_MAX_ID) -> Column:
    """Check that the account has no sponsor or is sponsored directly by a house account."""
    return F.col("sponsor_id").isNull() | (F.col("sponsor_id") <= house_max_id)


def is_branch_head(house_max_id: int = HOUSE_MAX_ID) -> Column:
    """Check that the account starts a branch, i.e. is a root but not a house account."""
    return is_root(house_max_id) & (F.col("id") > house_max_id)


def has_status(statuses: Sequence[str] = QUALIFYING_STATUSES) -> Column:
    """Check that the status exactly matches one of ``statuses``. Null evaluates to false."""
    return F.coalesce(F.col("status").isin(*statuses), F.lit(False))
