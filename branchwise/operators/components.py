"""Connected components, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.operators.joins import lookup
from branchwise.scratch import Workspace, spool


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` to ``group_id``, the minimum id in its connected component.

    ``edges`` has two id columns. A component's minimum id gets no row. The number of passes is
    logarithmic in the component size, and no pass grows the edge count or builds adjacency lists.
    """
    src, dst = edges.columns
    edges = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    # Spool rather than checkpoint: a checkpoint keeps its size estimate, which every join squares.
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.spool(edges.distinct().withColumn("moved", F.lit(True)))
        while not edges.filter("moved").isEmpty():
            edges = workspace.spool(_apply_small_star(_apply_large_star(edges)))
        return spool(
            edges.select(F.col("high").alias("id"), F.col("low").alias("group_id"))
        )


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lower"))
        .withColumnRenamed("high", "low")
    )
    return lookup(edges, min_neighbours, ["low"]).select(
        "high",
        F.coalesce("lower", "low").alias("low"),
        F.col("lower").isNotNull().alias("moved"),
    )


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Keep each id's edge to its minimum neighbour and link its other smaller neighbours to that."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    is_min_edge = F.col("low") == F.col("lowest")
    return (
        lookup(edges, min_neighbours, ["high"], "inner")
        .select(
            F.when(is_min_edge, F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("lowest").alias("low"),
            (F.col("moved") | ~is_min_edge).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
