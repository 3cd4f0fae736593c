"""Forecast each account's volume in the next campaign.

An account sells either close to its typical volume or nothing, so the forecast uses the median
rather than the mean to minimise absolute error. The model is a lookup table of the median ratio
of next volume to typical volume for each cohort.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.functions.amounts import zero_if_null
from branchwise.inputs import Inputs
from branchwise.operators.joins import lookup
from branchwise.plans.models.quality import (
    mean_absolute_error,
    store_evaluation_metrics,
)
from branchwise.scratch import new_scratch_path, materialize, spool
from branchwise.sources.tables import Table

_STATUSES = ("Z1", "Z2", "Z3", "Z4")
# Features that define a cohort, most predictive first. There are at most 6 * 2 * 5 * 2 cohorts.
_COHORT_COLUMNS = ("selling_fifths", "sold_now", "standing", "has_recruits")


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    campaign: int = 201907,
    recent_periods: int = 12,
    min_examples: int = 30,
) -> DataFrame:
    """Forecast the next volume of every account in ``campaign``, using data through that campaign.

    The model is written to ``volume_model`` and read back for scoring. Later rows are used only
    for ``actual_qv``, against which ``volume_quality`` evaluates the model and a last-value
    baseline.

    Training uses the full history. An account's typical volume and selling rate use a lookback of
    ``recent_periods``. A cohort with fewer than ``min_examples`` falls back to a coarser one.
    """
    output_dir = output_dir or new_scratch_path(spark, "forecast")
    inputs = Inputs(spark, data_dir)
    examples = spool(_build_examples(inputs, campaign, recent_periods))
    median_ratios = _fit_median_ratios(
        examples.filter(F.col("next_campaign") <= campaign), min_examples
    )
    model_table = Table(spark, f"{output_dir}/volume_model", median_ratios.schema)
    model_table.replace(median_ratios)

    future_volumes = inputs.accounts("qv", where=F.col("campaign") > campaign)
    actuals = future_volumes.withColumnRenamed("campaign", "next_campaign")
    scored = materialize(
        _with_forecast(
            examples.filter(F.col("campaign") == campaign), model_table.read()
        )
        .join(actuals, ["next_campaign", "id"], "left")
        .select("id", "last_qv", "forecast_qv", zero_if_null("qv").alias("actual_qv"))
    )
    store_evaluation_metrics(
        scored,
        f"{output_dir}/volume_quality",
        mean_absolute_error,
        actual="actual_qv",
        model="forecast_qv",
        baseline="last_qv",
    )
    return scored


def _build_examples(
    inputs: Inputs, last_campaign: int, recent_periods: int
) -> DataFrame:
    """Build one row per account and campaign. Only the target, ``next_qv``, uses future data."""
    status_index = zero_if_null(
        F.array_position(F.lit(list(_STATUSES)), F.col("status"))
    ).alias("standing")
    campaign_filter = F.col("campaign") <= last_campaign
    accounts = inputs.accounts(
        "sponsor_id",
        zero_if_null("qv").alias("last_qv"),
        status_index,
        where=campaign_filter,
    )
    sponsors = accounts.select(
        "campaign", F.col("sponsor_id").alias("id"), F.lit(1).alias("leads")
    )

    account_window = Window.partitionBy("id").orderBy("campaign_id")
    lookback_window = account_window.rangeBetween(-recent_periods, 0)
    volume = F.col("last_qv").cast("double")
    has_sales = (volume > 0).cast("int")
    cohort_features = {
        "selling_fifths": F.round(F.avg(has_sales).over(lookback_window) * 5),
        "sold_now": has_sales,
        "standing": F.col("standing"),
        "has_recruits": zero_if_null("leads"),
    }
    accounts_with_ordinal = inputs.calendar.with_ordinal(
        accounts.join(sponsors.distinct(), ACCOUNT_KEY_COLUMNS, "left")
    )
    return inputs.calendar.with_code(
        accounts_with_ordinal, "next_campaign", offset=1
    ).select(
        *ACCOUNT_KEY_COLUMNS,
        "next_campaign",
        "last_qv",
        F.exp(F.avg(F.when(volume > 0, F.log(volume))).over(lookback_window)).alias(
            "usual_qv"
        ),
        zero_if_null(F.sum(volume).over(account_window.rangeBetween(1, 1))).alias(
            "next_qv"
        ),
        *(
            cohort_features[column].cast("int").alias(column)
            for column in _COHORT_COLUMNS
        ),
    )


def _fit_median_ratios(training_examples: DataFrame, min_examples: int) -> DataFrame:
    """Compute the median ratio of each cohort with enough examples, at every rollup level.

    Ratios are rounded to three digits to bound the cardinality of the exact median's input.
    """
    ratio = F.col("next_qv") / F.col("usual_qv")
    rounding_unit = 10 ** (F.floor(F.log10(F.greatest(F.abs(ratio), F.lit(1)))) - 2)
    return (
        training_examples.filter(F.col("usual_qv").isNotNull())
        .groupBy(
            *_COHORT_COLUMNS,
            (F.round(ratio / rounding_unit) * rounding_unit).alias("seen_ratio"),
        )
        .agg(F.count("*").alias("times"))
        .rollup(*_COHORT_COLUMNS)
        .agg(
            F.percentile("seen_ratio", 0.5, F.col("times")).alias("ratio"),
            F.sum("times").alias("examples"),
            (len(_COHORT_COLUMNS) - F.bit_count(F.grouping_id())).alias("parts"),
        )
        .filter(F.col("examples") >= min_examples)
    )


def _with_forecast(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``forecast_qv``: typical volume times the ratio of the most specific matching cohort."""
    ratio_columns = []
    for num_features in range(len(_COHORT_COLUMNS), 0, -1):
        ratio_columns.append(f"ratio_{num_features}")
        cohort_ratios = model.filter(F.col("parts") == num_features).withColumnRenamed(
            "ratio", ratio_columns[-1]
        )
        examples = lookup(
            examples,
            cohort_ratios.select(*_COHORT_COLUMNS[:num_features], ratio_columns[-1]),
            _COHORT_COLUMNS[:num_features],
        )
    forecast = F.col("usual_qv") * F.coalesce(*ratio_columns, "sold_now")
    return examples.withColumn("forecast_qv", zero_if_null(forecast))
