"""SQL predicates that push a sales key filter down to an external database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.operators.ordered import with_rank
from branchwise.operators.sales import SALES_KEY
from branchwise.scratch import spool

# The longest IN list that all common databases accept.
LIST_KEYS = 1000


def build_key_predicates(accounts: DataFrame) -> DataFrame:
    """Build IN-list predicates that cover each of the accounts' sales keys exactly once.

    A key is a non-null (``campaign``, ``account_key``) pair. Keys are sorted and ranked from 1 to
    give each query index locality. Each output row holds a predicate (``condition``) and the rank
    of its last key (``last_key``). Only integers are interpolated into the SQL.
    """
    keys = (
        accounts.select(*(F.col(name).cast("long") for name in SALES_KEY))
        .dropna()
        .distinct()
    )
    in_list = F.array_join(
        F.sort_array(F.collect_list("account_key")).cast("array<string>"), ", "
    )
    predicate = F.format_string(
        "yyyycc = %d AND account_key IN (%s)", "campaign", in_list
    )
    return spool(
        with_rank(keys, [], SALES_KEY, "number")
        .groupBy("campaign", F.expr(f"(number - 1) div {LIST_KEYS}"))
        .agg(predicate.alias("condition"), F.max("number").alias("last_key"))
        .select("condition", "last_key")
    )
