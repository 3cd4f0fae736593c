"""Apply the change feed of sign-ups, corrections and removals to a roster.

Each change holds an account's full new row for one campaign. Conflicts are resolved by last write
wins: the greatest ``(changed_at, change_id)`` applies, regardless of arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS, has_key
from branchwise.operators.roster import first_per_key

# Values of a change's ``op``. When applied to a roster, any other value counts as a correction.
SIGN_UP = "I"
CORRECTION = "U"
REMOVAL = "D"

# Metadata that a versioned roster stores about the latest change applied to each row.
VERSION_SCHEMA = "action string, change_id bigint, changed_at timestamp"
_REMOVED = "removed"


def winning_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each non-null ``(campaign, id)``."""
    return first_per_key(
        changes.filter(has_key()),
        ACCOUNT_KEY_COLUMNS,
        [F.desc("changed_at"), F.desc("change_id")],
    )


def apply_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert or delete accounts according to the latest change for each key."""
    latest_changes = winning_changes(changes)
    upserts = latest_changes.filter(F.col("op") != REMOVAL).select(*accounts.columns)
    return accounts.join(
        latest_changes.select(*ACCOUNT_KEY_COLUMNS), ACCOUNT_KEY_COLUMNS, "left_anti"
    ).unionByName(upserts)


def add_version_columns(accounts: DataFrame) -> DataFrame:
    """Initialize a versioned roster for :func:`merge_changes`, marking every row as unchanged."""
    return accounts.withColumns(
        {
            "action": F.lit("kept"),
            "change_id": F.lit(None).cast("bigint"),
            "changed_at": F.lit(None).cast("timestamp"),
        }
    )


def merge_changes(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a batch of changes into a versioned roster. Batches may arrive in any order.

    A change replaces a row only if it is newer than the stored version, so the merge is
    idempotent. A removed account is retained as a tombstone that prevents older changes from
    reinserting it; :func:`drop_tombstones` filters these out.
    """
    latest_changes = winning_changes(changes)
    matched = roster.join(
        latest_changes.select(*ACCOUNT_KEY_COLUMNS), ACCOUNT_KEY_COLUMNS, "left_semi"
    )
    stored = matched.select(
        *ACCOUNT_KEY_COLUMNS, F.struct(*roster.columns).alias("stored")
    )
    is_newer = F.col("stored.change_id").isNull() | (
        F.struct("changed_at", "change_id")
        > F.struct("stored.changed_at", "stored.change_id")
    )
    action = (
        F.when(F.col("op") == REMOVAL, _REMOVED)
        .when(F.col("stored.action") != _REMOVED, "updated")
        .otherwise("inserted")
    )
    resolved = (
        latest_changes.join(stored, ACCOUNT_KEY_COLUMNS, "left")
        .withColumn("action", action)
        .select(
            F.when(is_newer, F.struct(*roster.columns))
            .otherwise(F.col("stored"))
            .alias("row")
        )
        .select("row.*")
    )
    return roster.join(
        latest_changes.select(*ACCOUNT_KEY_COLUMNS), ACCOUNT_KEY_COLUMNS, "left_anti"
    ).unionByName(resolved)


def drop_tombstones(roster: DataFrame) -> DataFrame:
    """Filter the tombstones of removed accounts out of a versioned roster."""
    return roster.filter(F.col("action") != _REMOVED)
