"""Compute exact Jaccard link counts and connectivity in candidate groups without listing pairs.

Each group is split into size-bounded blocks. Each pair of blocks, a *tile*, is compared with one
matrix product. A tile contains at most one task's share of all comparisons, so a skewed group is
distributed across the cluster. Three optimisations reduce the cost of very large groups:

* Sets are shuffled as their symmetric *difference* from the group's centre, the n-grams found in
  most of its sets. This encoding preserves the symmetric difference between any two sets.
* The *core* contains the sets within half the maximum distance of the centre. Jaccard distance
  satisfies the triangle inequality, so these are all linked to each other and need no comparison.
* *Outliers* (``_OUTSKIRTS``), such as pages that share a template, have too many unique n-grams for
  any two of them to be linked. Comparisons between them are skipped as well.
"""

import math
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchwise.llm.arrays import (
    Ragged,
    iter_key_groups,
    merge_linked_groups,
    rebatch_by_group,
)
from branchwise.llm.workers import Batches, map_batches
from branchwise.operators.joins import lookup, semi_join
from branchwise.scratch import Workspace

# Number of sets sampled to compute a group's centre. Smaller groups have an empty centre.
CENTRE_SAMPLE_SIZE = 31
# Assumed number of n-grams per set, used to size blocks.
TYPICAL_SHINGLES = 512
# With smaller blocks, shuffling the sets to their tiles would cost far more than comparing them.
MIN_BLOCK_SETS = 128

_MATRIX_CELLS = 1 << 22
_OUTSKIRTS, _MIDDLE, _CORE = _ZONES = range(3)
_LINKS_SCHEMA = "id long, links long, other_id long"
_TILE_KEY_COLUMNS = ("group_id", "low", "high")


def exact_links(
    sets: DataFrame, threshold: float, block_sets: int, work: Workspace
) -> DataFrame:
    """Compute the links within each group, returning ``id``, ``links`` and ``other_id``.

    ``sets`` must have ``id``, ``group_id``, ``copies`` and ``shingles``. A set's ``links`` sum to
    the total copies of all other similar sets in its group. The ``(id, other_id)`` edges connect
    exactly the sets that are transitively linked. ``block_sets`` is the approximate maximum number
    of sets per block and does not affect which sets are linked.
    """
    members = work.spool(_diff_against_centres(sets, threshold))
    group_stats = work.spool(_summarise_groups(members, block_sets))
    large_groups = group_stats.filter(F.col("loads")[_MIDDLE] > block_sets)
    if large_groups.count():
        excess = work.spool(
            _compute_excess(semi_join(members, large_groups, ["group_id"]))
        )
        members = _flag_outliers(members, excess, threshold)
        group_stats = work.spool(_summarise_groups(members, block_sets))

    layouts = group_stats.withColumn(
        "blocks", _count_zone_blocks(group_stats, block_sets)
    ).drop("loads", "counts")
    members_with_layout = lookup(members, layouts, ["group_id"], "inner")
    core_links = members_with_layout.filter(F.col("zone") == _CORE).selectExpr(
        "id", "core_copies - copies AS links", "core_id AS other_id"
    )
    compare = partial(_compare_tiles, threshold=threshold)
    tile_links = map_batches(_tiles(members_with_layout), compare, _LINKS_SCHEMA)
    return work.spool(tile_links.unionByName(core_links))


def compute_pair_links(
    sets: DataFrame, pairs: DataFrame, threshold: float
) -> DataFrame:
    """Compute links like :func:`exact_links`, for distinct ``pairs`` only, one tile per ``path``."""
    edges = F.array(
        F.struct("id", "other_id"), F.expr("struct(other_id AS id, id AS other_id)")
    )
    members = (
        pairs.select(F.col("path").alias("group_id"), F.inline(edges))
        .groupBy("group_id", "id")
        .agg(F.collect_list("other_id").alias("partners"))
    )
    full_sets = sets.selectExpr(
        "id", "copies", "size(shingles) AS size", "shingles AS difference"
    )
    tiles = members.join(full_sets, "id").withColumns(
        dict.fromkeys(("low", "high", "block"), F.lit(0))
    )
    partitioned = tiles.repartition("group_id").sortWithinPartitions("group_id", "id")
    return map_batches(
        partitioned, partial(_compare_tiles, threshold=threshold), _LINKS_SCHEMA
    )


def _diff_against_centres(sets: DataFrame, threshold: float) -> DataFrame:
    """Encode each set as its symmetric ``difference`` from the group's centre.

    The first ``extras`` elements are the n-grams that are not in the centre.
    """
    centre = F.coalesce("centre", F.array())
    distance = (
        2
        * F.size("difference")
        / (F.col("size") + F.size(centre) + F.size("difference"))
    )
    return (
        lookup(sets, _compute_centres(sets), ["group_id"])
        .withColumns(
            {"size": F.size("shingles"), "extras": F.array_except("shingles", centre)}
        )
        .withColumn(
            "difference", F.concat("extras", F.array_except(centre, "shingles"))
        )
        .withColumn(
            "zone", F.when(distance < (1 - threshold) / 2, _CORE).otherwise(_MIDDLE)
        )
        .withColumn("extras", F.size("extras"))
        .drop("shingles", "centre")
    )


def _compute_centres(sets: DataFrame) -> DataFrame:
    by_group = Window.partitionBy("group_id")
    sample_rank = F.row_number().over(by_group.orderBy(F.xxhash64("id")))
    sampled_ids = (
        sets.select("group_id", "id", sample_rank.alias("seat"))
        .filter(F.col("seat") <= CENTRE_SAMPLE_SIZE)
        .withColumn("seats", F.max("seat").over(by_group))
        .filter(F.col("seats") == CENTRE_SAMPLE_SIZE)
    )
    sampled_sets = sets.join(sampled_ids, "id", "left_semi")
    shingles = sampled_sets.select("group_id", F.explode("shingles").alias("shingle"))
    majority_shingles = (
        shingles.groupBy("group_id", "shingle")
        .count()
        .filter(F.col("count") > CENTRE_SAMPLE_SIZE // 2)
    )
    return majority_shingles.groupBy("group_id").agg(
        F.collect_list("shingle").alias("centre")
    )


def _compute_excess(members: DataFrame) -> DataFrame:
    """Compute each set's ratio of unique to potentially shared n-grams within its group."""
    extra_shingles = F.explode(F.slice("difference", 1, "extras")).alias("shingle")
    unique_shingles = (
        members.select("group_id", "id", "size", extra_shingles)
        .groupBy("group_id", "shingle")
        .agg(
            F.count("*").alias("sets"),
            F.min("id").alias("id"),
            F.min("size").alias("size"),
        )
        .filter("sets = 1")
    )
    excess = F.count("*") / F.greatest(F.col("size") - F.count("*"), F.lit(1))
    return (
        unique_shingles.groupBy("id", "size").agg(excess.alias("excess")).drop("size")
    )


def _flag_outliers(
    members: DataFrame, excess: DataFrame, threshold: float
) -> DataFrame:
    """Flag outliers and drop sets that cannot reach the similarity threshold.

    The union-to-intersection ratio of two sets is at least 1 plus the sum of their ``excess``.
    """
    max_excess = 1 / threshold - 1 + 1e-9
    zone = F.when(F.col("excess") > max_excess / 2, _OUTSKIRTS).otherwise(F.col("zone"))
    can_link = F.col("excess").isNull() | (F.col("excess") <= max_excess)
    return members.join(excess, "id", "left").filter(can_link).withColumn("zone", zone)


def _summarise_groups(members: DataFrame, block_sets: int) -> DataFrame:
    """Aggregate each group's zone ``counts`` and ``loads``, and its core's copies and minimum id."""
    load = F.least(
        F.greatest(F.size("difference") / TYPICAL_SHINGLES, F.lit(1)), F.lit(block_sets)
    )
    zone_filters = [F.col("zone") == zone for zone in _ZONES]
    in_core = zone_filters[_CORE]
    return members.groupBy("group_id").agg(
        F.array(*map(F.count_if, zone_filters)).alias("counts"),
        F.array(
            *(F.sum(F.when(in_zone, load).otherwise(0)) for in_zone in zone_filters)
        ).alias("loads"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(in_core, F.col("id"))).alias("core_id"),
    )


def _count_zone_blocks(group_stats: DataFrame, block_sets: int) -> Column:
    """Compute the block count per zone so that each tile has about one task's share of the work."""
    outlier_load, middle_load, core_load = (F.col("loads")[zone] for zone in _ZONES)
    comparisons = (
        middle_load * (middle_load / 2 + outlier_load + core_load)
        + outlier_load * core_load
    )
    num_tasks = int(group_stats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work_per_task = (group_stats.agg(F.sum(comparisons)).first()[0] or 0) / num_tasks
    # Tiles are square, unless one of their sides is too narrow to fill a block.
    square_side = F.lit(max(math.sqrt(work_per_task), MIN_BLOCK_SETS))
    narrow_side = middle_load + F.least(outlier_load, core_load)
    block_size = F.least(
        F.greatest(square_side, F.try_divide(F.lit(work_per_task), narrow_side)),
        F.lit(block_sets),
    )
    return F.zip_with(
        "loads", "counts", lambda load, count: F.least(F.ceil(load / block_size), count)
    )


def _tiles(placed: DataFrame) -> DataFrame:
    """Replicate each set for every block it is compared with. Blocks are numbered in zone order."""
    zone = F.col("zone")
    block_counts = F.col("blocks")
    offsets = F.array(
        *accumulate((block_counts[zone_id] for zone_id in _ZONES), initial=F.lit(0))
    )
    block = offsets[zone] + F.pmod(F.xxhash64("id"), block_counts[zone])
    start = F.when(zone == _OUTSKIRTS, offsets[_MIDDLE]).otherwise(0)
    end = F.when(zone == _CORE, offsets[_CORE]).otherwise(offsets[len(_ZONES)])
    partner_blocks = F.sequence(start, end - 1)
    return (
        placed.filter(start < end)
        .withColumn("block", block)
        .withColumn("partner", F.explode(partner_blocks))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(*_TILE_KEY_COLUMNS, "block", "id", "copies", "size", "difference")
        .repartition(*_TILE_KEY_COLUMNS)
        .sortWithinPartitions(*_TILE_KEY_COLUMNS, "id")
    )


def _compare_tiles(batches: Batches, threshold: float) -> Batches:
    for batch in rebatch_by_group(batches, *_TILE_KEY_COLUMNS):
        yield pa.concat_batches(
            [
                _compare_tile(tile, threshold)
                for tile in iter_key_groups(batch, *_TILE_KEY_COLUMNS)
            ]
        )


def _compare_tile(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    ids, copies, sizes, blocks = (
        tile[name].to_numpy() for name in ("id", "copies", "size", "block")
    )
    low, high = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    differences = Ragged.of_lists(tile["difference"])
    lengths = differences.lengths.astype(np.int32)
    diff_sizes = (
        lengths[low, None]
        + lengths[high]
        - 2 * _compute_intersection_sizes(differences, low, high)
    )
    total_sizes = sizes[low, None] + sizes[high]
    # Jaccard similarity, computed as (2 * intersection) / (2 * union).
    is_linked = (
        (total_sizes - diff_sizes) / (total_sizes + diff_sizes) >= threshold
    ) & (low[:, None] != high)
    if "partners" in tile.schema.names:
        partners = Ragged.of_lists(tile["partners"])
        is_candidate = np.zeros_like(is_linked)
        is_candidate[partners.owners, np.searchsorted(ids, partners.values)] = True
        is_linked &= is_candidate

    link_counts = np.zeros(len(ids), np.int64)
    link_counts[low], link_counts[high] = (
        is_linked @ copies[high],
        copies[low] @ is_linked,
    )
    components = np.arange(len(ids))
    for start in range(0, len(low), 256):
        rows, columns = np.nonzero(is_linked[start : start + 256])
        components = merge_linked_groups(components, low[start + rows], high[columns])
    return pa.record_batch(
        {"id": ids, "links": link_counts, "other_id": ids[components]}
    ).filter(link_counts > 0)


def _compute_intersection_sizes(
    sets: Ragged, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes from a binary matrix of elements in two or more sets."""
    _, element_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts[element_ids] > 1
    rows = sets.owners[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[element_ids[is_shared]]
    num_rows = len(sets.lengths)
    num_columns = np.count_nonzero(counts > 1)
    chunk_size = max(min(_MATRIX_CELLS // num_rows, num_columns), 1)
    intersection_sizes = np.zeros((len(low), len(high)), np.int32)
    for start in range(0, num_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        matrix = np.zeros((num_rows, chunk_size), np.float32)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += (matrix[low] @ matrix[high].T).astype(np.int32)
    return intersection_sizes
