"""Measuring a prediction on held-out rows, and recording it beside a simple baseline."""

from collections.abc import Callable
from functools import partial

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.session import run_concurrently
from branchwise.sources.tables import Table

# Compares the double columns ``prediction`` and ``actual`` of some rows.
MetricFn = Callable[[DataFrame], float | None]


def area_under_roc(rows: DataFrame) -> float:
    """The chance that a case that happened was given a higher prediction than one that did not."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="prediction", labelCol="actual"
    )
    return evaluator.evaluate(rows)


def mean_absolute_error(rows: DataFrame) -> float | None:
    """How far the prediction is off on average."""
    return rows.agg(F.avg(F.abs(F.col("prediction") - F.col("actual")))).first()[0]


def store_evaluation_metrics(
    scored: DataFrame,
    path: str,
    measure: MetricFn,
    *,
    actual: str,
    model: str,
    baseline: str
) -> None:
    """Store one row with the measure of the ``model`` column and that of the ``baseline``."""

    def score(prediction: str) -> float | None:
        pairs = scored.select(
            F.col(prediction).cast("double"), F.col(actual).cast("double")
        )
        return measure(pairs.toDF("prediction", "actual"))

    spark = scored.sparkSession
    of_model, of_baseline = run_concurrently(
        spark, partial(score, model), partial(score, baseline)
    )
    report = {"measure": measure.__name__, "model": of_model, "baseline": of_baseline}
    row = spark.range(1).select(
        *(F.lit(value).alias(name) for name, value in report.items())
    )
    Table(spark, path, "measure string, model double, baseline double").replace(row)
