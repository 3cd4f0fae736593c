"""Order deduplication, including arbitrarily late duplicates, and attribution to accounts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame

from branchwise.functions.times import time_bucket
from branchwise.operators.sales import get_key_owners
from branchwise.operators.toplines import assign_toplines
from branchwise.rules import CAMPAIGN_DAYS
from branchwise.sources.tables import PartitionedTable
from branchwise.streaming.run import StreamRun

# Event-time state is grouped into time buckets (slots) of this length.
SLOT_LENGTH = timedelta(days=2 * CAMPAIGN_DAYS)


def order_time_slot(event_time: Column | str) -> Column:
    return time_bucket(event_time, SLOT_LENGTH).alias("slot")


def read_deduplicated_orders(run: StreamRun) -> DataFrame:
    """Return the order stream deduplicated by ``order_id``, with an event-time ``slot`` column."""
    orders = run.open("account_orders").dropDuplicates(["order_id"])
    return orders.select("*", order_time_slot("ordered_at"))


def key_toplines(run: StreamRun) -> PartitionedTable:
    """Write a lookup table mapping each campaign and sales key to its owner's ``id`` and topline."""
    labelled_roster = assign_toplines(run.inputs.roster("sponsor_id", "account_key"))
    key_owners = get_key_owners(labelled_roster, "topline_id")
    table = run.table("key_toplines", key_owners.schema, order=["account_key"])
    table.replace(key_owners)
    return table
