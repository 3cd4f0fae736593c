"""Approximate aggregations using sketches whose size is bounded regardless of group size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.inputs import Inputs
from branchwise.operators.activity import deduplicate_orders
from branchwise.operators.climb import climb, get_sponsors
from branchwise.operators.forest import CYCLE_KEY, break_cycles, gather
from branchwise.operators.joins import lookup
from branchwise.operators.roster import current_rows
from branchwise.rules import CAMPAIGNS_PER_YEAR
from branchwise.scratch import new_scratch_path, spool
from branchwise.sources.tables import Table

# 2^14 HyperLogLog registers: at most 8 KB per sketch, and a standard error of 0.8%.
_HLL_BITS = 14
# A KLL quantile sketch of this size has a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
_PERCENTILES = (50, 90, 99)
# A frequent-items sketch of this size has a count error below 0.03% of the total row count.
_TRACKED_SPONSORS = 10_000
# Pre-merge partial sketches in this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 512


def approx_active_accounts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct account keys with orders in each campaign and its trailing year.

    Writes one sketch per campaign for use by :func:`estimate_active_accounts`.
    """
    inputs = Inputs(spark, data_dir)
    orders = inputs.table("account_orders").filter(F.col("account_key").isNotNull())
    campaign_sketches = (
        deduplicate_orders(orders, "campaign", "account_key")
        .groupBy("campaign")
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg("account_key", _HLL_BITS).alias("keys"),
        )
    )
    sketches_table = _activity_sketches_table(
        spark, output_dir or new_scratch_path(spark, "active-accounts")
    )
    sketches_table.replace(inputs.calendar.known(campaign_sketches))

    # Each sketch contributes to the trailing-year windows of its own campaign and the next 25.
    ordinal = F.col("campaign_id")
    window_ends = F.explode(F.sequence(ordinal, ordinal + CAMPAIGNS_PER_YEAR - 1))
    stored_sketches = sketches_table.read()
    trailing_year_counts = (
        stored_sketches.select(window_ends.alias("campaign_id"), "keys")
        .groupBy("campaign_id")
        .agg(
            _estimate_distinct_count(F.hll_union_agg("keys")).alias(
                "year_active_accounts"
            )
        )
    )
    return stored_sketches.join(trailing_year_counts, "campaign_id").select(
        "campaign",
        "order_count",
        _estimate_distinct_count(F.col("keys")).alias("active_accounts"),
        "year_active_accounts",
    )


def estimate_active_accounts(
    spark: SparkSession, output_dir: str, campaign_range: tuple[int, int]
) -> int:
    """Estimate the distinct account keys with orders in a campaign range from stored sketches."""
    sketches = _activity_sketches_table(spark, output_dir).read()
    sketches_in_range = sketches.filter(F.col("campaign").between(*campaign_range))
    return sketches_in_range.agg(
        _estimate_distinct_count(F.hll_union_agg("keys"))
    ).first()[0]


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of volume per campaign and badge title.

    The sketch stores integer cents, so every estimate exactly matches an observed volume.
    """
    accounts = Inputs(spark, data_dir).accounts("badge_title", "qv")
    cents = (F.col("qv") * 100).cast("bigint")

    def estimate_percentile(rank: int) -> Column:
        estimate = F.kll_sketch_get_quantile_bigint("cents", F.lit(rank / 100))
        return (
            (estimate.cast("decimal(20,0)") / 100)
            .cast("decimal(18,2)")
            .alias(f"qv_p{rank}")
        )

    return (
        accounts.filter(F.col("qv").isNotNull())
        .groupBy("campaign", "badge_title")
        .agg(
            F.count("*").alias("account_count"),
            F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("cents"),
        )
        .select(
            "campaign",
            "badge_title",
            "account_count",
            *map(estimate_percentile, _PERCENTILES),
        )
    )


def approx_heavy_sponsors(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find the sponsors referenced by at least ``min_share`` of the raw roster, in a single pass.

    To avoid false negatives, sponsors estimated slightly below that share are also returned.
    """
    threshold = 0.75 * min_share
    max_candidates = int(1 / threshold) + 1
    max_tracked = max(_TRACKED_SPONSORS, 20 * max_candidates)
    sketch = F.expr(f"approx_top_k_accumulate(sponsor_id, {max_tracked})")
    top_sponsors = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_candidates})"
    )
    return (
        Inputs(spark, data_dir)
        .table("accounts")
        .filter(F.col("sponsor_id").isNotNull())
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.lit(True))
        .agg(top_sponsors.alias("widest"), F.sum("rows").alias("total_rows"))
        .select(F.inline("widest").alias("sponsor_id", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= threshold * F.col("total_rows"))
    )


def approx_downline_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's number of distinct descendants across all campaigns.

    Builds a sketch of each sponsor's direct recruits and propagates only sketches up the tree.
    """
    roster = Inputs(spark, data_dir).roster("sponsor_id")
    recruit_sketches = (
        current_rows(roster)
        .filter(F.col("sponsor_id") != F.col("id"))
        .groupBy("campaign", F.col("sponsor_id").alias("id"))
        .agg(F.hll_sketch_agg("id", _HLL_BITS).alias("people"))
    )
    forest = break_cycles(
        spool(
            climb(get_sponsors(roster), {}).join(recruit_sketches, ACCOUNT_KEY_COLUMNS)
        )
    )
    subtrees = gather(forest, {"people": F.hll_union_agg})
    # Cycle members share the descendants of the cycle's smallest id, but must not count themselves.
    on_cycle = F.col("lap").isNotNull() & (F.col("sponsor_id") != F.col("id"))
    cycle_sketches = subtrees.filter(F.col("id") == F.col("cycle_id")).select(
        *CYCLE_KEY, "people"
    )
    cycle_members = lookup(
        subtrees.filter(on_cycle).drop("people"), cycle_sketches, CYCLE_KEY
    )
    reach = _estimate_distinct_count(F.hll_union_agg("people")) - F.bool_or(
        on_cycle
    ).cast("int")
    return (
        subtrees.filter(~on_cycle)
        .unionByName(cycle_members)
        .groupBy("id")
        .agg(F.count("*").cast("int").alias("campaign_count"), reach.alias("reach"))
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union makes it independent of insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def _activity_sketches_table(spark: SparkSession, output_dir: str) -> Table:
    schema = "campaign bigint, campaign_id bigint, order_count bigint, keys binary"
    return Table(spark, f"{output_dir}/activity_sketches", schema)
