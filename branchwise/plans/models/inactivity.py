"""Predict which active accounts will not order in the next campaign, to prioritise sales calls."""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise.functions.amounts import zero_if_null
from branchwise.inputs import Inputs
from branchwise.operators.activity import get_order_activity
from branchwise.operators.sales import SALES_KEY
from branchwise.plans.models.quality import area_under_roc, store_evaluation_metrics
from branchwise.scratch import new_scratch_path, materialize, spool

# Statuses encoded as binary features.
_STATUSES = ("Z1", "Z2", "Z3", "Z4")
_FEATURES = (
    "active_one_before",
    "active_two_before",
    "activity_rate",
    "log_tenure",
    "is_new",
    "ordered_repeatedly",
    *_STATUSES,
)
_DEFAULT_RISK = 0.5


def inactivity_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    campaign: int = 201908,
    recent_periods: int = 12,
) -> DataFrame:
    """Score each account key active in ``campaign`` by its risk of not ordering in the next one.

    A logistic regression is trained on campaigns up to this one, saved to ``inactivity_model`` and
    reloaded for scoring. Later orders are used only for the ``went_inactive`` evaluation label.
    ``inactivity_quality`` compares the model with a baseline that counts how many of the previous
    two campaigns were missed.

    Training uses the full history; activity rate and tenure look back ``recent_periods``. If there
    is no training data, the job logs a warning, saves no model and scores every key 0.5.
    """
    output_dir = output_dir or new_scratch_path(spark, "inactivity")
    inputs = Inputs(spark, data_dir)
    examples = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(spool(_build_examples(inputs, campaign, recent_periods)))
    training_df = examples.filter(F.col("next_campaign") <= campaign)
    scoring_df = examples.filter(F.col("campaign") == campaign)
    predictions = _with_risk(scoring_df, training_df, f"{output_dir}/inactivity_model")

    future_orders = inputs.table("account_orders").filter(F.col("campaign") > campaign)
    future_activity = future_orders.select(
        "account_key",
        F.col("campaign").alias("next_campaign"),
        F.lit(True).alias("came_back"),
    )
    scored = materialize(
        predictions.join(
            future_activity.distinct(), ["account_key", "next_campaign"], "left"
        ).select(
            "account_key",
            "risk",
            F.col("came_back").isNull().alias("went_inactive"),
            (2 - F.col("active_one_before") - F.col("active_two_before")).alias(
                "missed"
            ),
        )
    )
    store_evaluation_metrics(
        scored,
        f"{output_dir}/inactivity_quality",
        area_under_roc,
        actual="went_inactive",
        model="risk",
        baseline="missed",
    )
    return scored.drop("missed")


def _build_examples(
    inputs: Inputs, last_campaign: int, recent_periods: int
) -> DataFrame:
    """Build one example per account key and active campaign. Only ``label`` uses future data."""
    within_cutoff = F.col("campaign") <= last_campaign
    activity = get_order_activity(
        inputs.table("account_orders").filter(within_cutoff), inputs.calendar
    )
    ordinal = F.col("campaign_id")
    account_window = Window.partitionBy("account_key").orderBy(ordinal)

    def count_active_periods(start: int, end: int) -> Column:
        return F.count("*").over(account_window.rangeBetween(start, end))

    tenure = F.least(
        ordinal - F.min(ordinal).over(account_window), F.lit(recent_periods)
    )
    activity_features = activity.withColumns(
        {
            "active_one_before": count_active_periods(-1, -1),
            "active_two_before": count_active_periods(-2, -2),
            "activity_rate": (count_active_periods(-recent_periods, -1) + 1)
            / (tenure + 2),
            "log_tenure": F.log1p(tenure),
            "is_new": tenure == 0,
            "ordered_repeatedly": F.col("order_count") > 1,
            "label": 1 - count_active_periods(1, 1),
        }
    )
    status_flags = (
        (F.col("status") == status).cast("int").alias(status) for status in _STATUSES
    )
    status_features = (
        inputs.accounts("account_key", *status_flags, where=within_cutoff)
        .groupBy(*SALES_KEY)
        .agg(*(F.max(status).alias(status) for status in _STATUSES))
    )
    return (
        inputs.calendar.with_code(activity_features, "next_campaign", offset=1)
        .join(status_features, SALES_KEY, "left")
        .withColumns({status: zero_if_null(status) for status in _STATUSES})
        .select(*SALES_KEY, "next_campaign", "label", *_FEATURES)
    )


def _with_risk(
    scoring_df: DataFrame, training_df: DataFrame, model_path: str
) -> DataFrame:
    if training_df.isEmpty():
        logging.getLogger(__name__).warning(
            "no earlier campaign to learn from; no model is stored"
        )
        return scoring_df.withColumn("risk", F.lit(_DEFAULT_RISK))
    estimator = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
    estimator.fit(training_df).write().overwrite().save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(scoring_df)
    # Round for reproducibility: the last digits depend on the summation order of partial gradients.
    return scored.withColumn(
        "risk", F.round(vector_to_array(F.col("probability"))[1], 6)
    )
