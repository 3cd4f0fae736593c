"""Segment a campaign's sponsors by recruit count and sales volume."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import zero_if_null, total
from branchwise.functions.campaigns import in_campaigns
from branchwise.inputs import Inputs
from branchwise.rules import CLOSING_CAMPAIGN
from branchwise.scratch import new_scratch_path, materialize, pin_and_measure
from branchwise.sources.tables import Table

SPONSORS_PER_PARTITION = 100_000

_FEATURES = ("recruits", "own_qv", "recruit_qv")


def sponsor_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    campaign: int = CLOSING_CAMPAIGN,
    segments: int = 5,
    seed: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Cluster sponsors with k-means on three log-transformed, standardised features.

    ``segment_model`` stores the centroid and scaling statistics per segment and feature. Results
    are deterministic for a given ``seed`` and ``partitions``, regardless of input row order. The
    default is one partition per ``SPONSORS_PER_PARTITION`` sponsors.
    """
    output_dir = output_dir or new_scratch_path(spark, "segments")
    accounts = Inputs(spark, data_dir).accounts(
        "sponsor_id", "qv", where=in_campaigns(campaign)
    )
    features_df = _build_sponsor_features(accounts)
    summary = F.struct(F.count("*"), *map(_scaling_stats, _FEATURES))
    sponsors, (sponsor_count, *stats) = pin_and_measure(features_df, summary)
    stats_by_feature = dict(zip(_FEATURES, stats))
    scaled_features = {
        name: (_log_transform(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in stats_by_feature.items()
    }
    # K-means samples initial centroids per partition, so partition and sort by id for determinism.
    points = materialize(
        sponsors.repartition(
            partitions or sponsor_count // SPONSORS_PER_PARTITION + 1, "id"
        )
        .sortWithinPartitions("id")
        .withColumn("point", F.array(*scaled_features.values()))
    )
    clustered = _with_segment(points, segments, seed)

    model_df = clustered.groupBy("segment").agg(
        *(
            F.struct(
                F.avg(scaled_features[name]).alias("centre"),
                F.lit(mean).alias("mean"),
                F.lit(stddev).alias("deviation"),
            ).alias(name)
            for name, (mean, stddev) in stats_by_feature.items()
        )
    )
    Table(spark, f"{output_dir}/segment_model", model_df.schema).replace(model_df)
    return clustered.select("id", *_FEATURES, "segment")


def _build_sponsor_features(accounts: DataFrame) -> DataFrame:
    recruit_totals = (
        accounts.filter(F.col("sponsor_id") != F.col("id"))
        .groupBy(F.col("sponsor_id").alias("id"))
        .agg(F.count("*").alias("recruits"), total("qv").alias("recruit_qv"))
    )
    return accounts.select("id", zero_if_null("qv").alias("own_qv")).join(
        recruit_totals, "id"
    )


def _with_segment(points: DataFrame, segments: int, seed: int) -> DataFrame:
    """Assign each point to a k-means cluster, capping k at the number of distinct points."""
    k = points.select("point").distinct().limit(segments).count()
    if k < 2:
        return points.withColumn("segment", F.lit(0))
    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    kmeans = KMeans(k=k, seed=seed, initSteps=k, maxIter=100, tol=1e-2)
    return kmeans.setPredictionCol("segment").fit(vectors).transform(vectors)


def _log_transform(measure: str) -> Column:
    return F.log1p(F.greatest(F.col(measure).cast("double"), F.lit(0.0)))


def _scaling_stats(measure: str) -> Column:
    """Return the log-scale mean and standard deviation, rounded to remove summation-order noise."""
    statistics = (F.avg(_log_transform(measure)), F.stddev_pop(_log_transform(measure)))
    return F.array(*(zero_if_null(F.round(statistic, 9)) for statistic in statistics))
