"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each run buckets all sets by a sampled MinHash token, then recursively splits each bucket on its own
sample of tokens, ``1 / threshold`` on average. A pair at the threshold therefore collides on one
path in expectation, while less similar pairs are separated. A path terminates in one of two ways:

* A small bucket is brute-forced on sketches in a single task.
* A large bucket with high mean similarity would never shrink, so it is emitted as one group.

In both cases a spanning forest of the bucket links its sets into groups. A small bucket's candidate
pairs are enumerated only for large, loosely connected groups. Each level is one Spark iteration
across all runs, and runs are added until the target recall is met at the depths actually reached.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.llm.arrays import Ragged, merge_linked_groups, rebatch_by_group
from branchwise.llm.shingles import NUM_MIN_HASHES
from branchwise.llm.workers import Batches, map_batches
from branchwise.operators.joins import lookup
from branchwise.scratch import Workspace

SIGNATURE_SCHEMA = "tokens array<int>, sketch binary, bits long"

# Path depth assumed when estimating the number of runs.
_EXPECTED_DEPTH = 4


def build_signature_columns(tokens: np.ndarray) -> dict[str, pa.Array]:
    """Build ``tokens``, ``sketch`` (each token's low byte) and ``bits`` (first 64 sign bits)."""
    offsets = np.arange(len(tokens) + 1) * NUM_MIN_HASHES
    return {
        "tokens": Ragged(tokens.ravel(), offsets).as_lists(),
        "sketch": Ragged(tokens.astype(np.uint8).ravel(), offsets)
        .as_binary()
        .cast(pa.binary()),
        "bits": pa.array(np.packbits(tokens[:, :64] < 0).view(np.int64)),
    }


class Buckets(NamedTuple):
    """Terminal buckets: members of ``small`` ones, and edges in high-similarity ``alike`` ones."""

    small: DataFrame
    alike: DataFrame


@dataclass(frozen=True)
class ChosenPaths:
    """Chosen-path LSH. ``recall`` is the minimum collision probability at the ``threshold``."""

    threshold: float = 0.8
    recall: float = 0.999
    bucket_limit: int = 250

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must be in (0, 1], and the recall in (0, 1)"
            )

    def buckets(self, signatures: DataFrame, workspace: Workspace) -> Buckets:
        small_dfs = []
        edge_dfs = [signatures.selectExpr("id", "id AS other_id").limit(0)]
        depths: dict[int, int] = {}
        while runs := self._runs_to_add(depths):
            paths_df = _build_root_paths(signatures, runs)
            while runs:
                depths |= {run: depths.get(run, 0) + 1 for run in runs}
                sizes_df = (
                    paths_df.groupBy("path")
                    .agg(F.count("*").alias("size"))
                    .filter("size > 1")
                )
                bucketed_df = workspace.spool(
                    lookup(paths_df, sizes_df, ["path"], "inner")
                )
                small_dfs.append(bucketed_df.filter(F.col("size") <= self.bucket_limit))
                large_df = bucketed_df.filter(F.col("size") > self.bucket_limit)
                if not large_df.count():
                    break
                flagged_df = workspace.spool(
                    lookup(large_df, self._likeness(large_df), ["path"], "inner")
                )
                edge_dfs.append(flagged_df.filter("alike").select("id", "other_id"))
                dissimilar_df = flagged_df.filter("NOT alike")
                paths_df, runs = (
                    self._split(dissimilar_df),
                    dissimilar_df.agg(F.collect_set("run")).first()[0],
                )
        return Buckets(
            *(reduce(DataFrame.unionByName, dfs) for dfs in (small_dfs, edge_dfs))
        )

    def ties(self, buckets: Buckets) -> DataFrame:
        """Return ``(id, other_id)`` edges that connect potentially similar sets."""
        partitioned_df = _partition_by_path(
            buckets.small.select("path", "id", "sketch")
        )
        edges_df = map_batches(
            partitioned_df, self._brute_force, "id long, other_id long"
        )
        return edges_df.unionByName(buckets.alike)

    def pairs(self, small_df: DataFrame) -> DataFrame:
        """Return candidate pairs that differ in ``group_id``, each with its first ``path``."""
        partitioned_df = _partition_by_path(
            small_df.select("path", "run", "id", "group_id", "sketch")
        )
        schema = "path long, run int, id long, other_id long"
        pairs_df = map_batches(partitioned_df, self._likely_pairs, schema)
        return pairs_df.groupBy("id", "other_id").agg(
            F.min(F.struct("run", "path")).path.alias("path")
        )

    def _runs_to_add(self, depths: dict[int, int]) -> list[int]:
        """Return ids for the extra runs needed to meet the recall, given completed runs' depths."""
        miss_prob = math.prod(map(self._miss_chance, depths.values()))
        num_runs = math.log(
            (1 - self.recall) / miss_prob, self._miss_chance(_EXPECTED_DEPTH)
        )
        return list(range(len(depths), len(depths) + math.ceil(num_runs)))

    def _miss_chance(self, depth: int) -> float:
        """Return the probability that one run of this depth misses a pair at the threshold."""
        min_children, extra_prob = divmod(1 / self.threshold, 1)
        miss_prob = 1 - self.threshold
        for _ in range(depth - 1):
            miss_prob = 1 - self.threshold * (
                1 - miss_prob**min_children * (1 - extra_prob + extra_prob * miss_prob)
            )
        return max(miss_prob, 1e-9)

    def _less_errors(self, num_std_errors: int) -> float:
        """Return the threshold minus ``num_std_errors`` standard errors of the sketch estimate."""
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / NUM_MIN_HASHES)
        return self.threshold - num_std_errors * std_error

    def _likeness(self, large_df: DataFrame) -> DataFrame:
        """Flag buckets with high mean similarity. Two sets match on a bit with probability
        ``(1 + similarity) / 2``, so bit counts estimate the mean without pairwise comparisons.
        """
        bit_freqs = F.array(
            *(F.sum(F.getbit("bits", F.lit(bit))) / F.count("*") for bit in range(64))
        )
        mean_similarity = (
            F.aggregate(
                bit_freqs, F.lit(0.0), lambda acc, freq: acc + (2 * freq - 1) ** 2
            )
            / 64
        )
        # Above this cutoff, sketch noise alone would connect most of the bucket.
        is_similar = mean_similarity >= max(self._less_errors(7), self.threshold / 2)
        return large_df.groupBy("path").agg(
            F.min("id").alias("other_id"), is_similar.alias("alike")
        )

    def _split(self, df: DataFrame) -> DataFrame:
        def hash_child_path(child_index: Column) -> Column:
            token_index = F.pmod(F.hash("path", child_index), F.lit(NUM_MIN_HASHES))
            return F.xxhash64(
                "path", child_index, F.substring("sketch", token_index + 1, 1)
            )

        jitter = F.pmod(F.hash("path"), F.lit(1 << 20)) / (1 << 20)
        children = F.transform(
            F.sequence(F.lit(1), F.floor(1 / self.threshold + jitter)), hash_child_path
        )
        return df.select(
            "id", "sketch", "bits", "run", F.explode(children).alias("path")
        )

    def _brute_force(self, batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "path"):
            ids, id_indices = np.unique(batch["id"].to_numpy(), return_inverse=True)
            labels = np.arange(len(ids))
            sketches = _get_sketch_matrix(batch)
            for rows, offset in _iter_bucket_pairs(batch):
                unmerged = rows[
                    labels[id_indices[rows]] != labels[id_indices[rows + offset]]
                ]
                matches = self._likely(sketches, unmerged, offset)
                labels = merge_linked_groups(
                    labels, id_indices[matches], id_indices[matches + offset]
                )
            non_roots = np.flatnonzero(ids[labels] != ids)
            yield pa.record_batch(
                {"id": ids[non_roots], "other_id": ids[labels[non_roots]]}
            )

    def _likely_pairs(self, batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "path"):
            labels = batch["group_id"].to_numpy()
            sketches = _get_sketch_matrix(batch)
            for rows, offset in _iter_bucket_pairs(batch):
                matches = self._likely(
                    sketches, rows[labels[rows] != labels[rows + offset]], offset
                )
                candidates = batch.select(["path", "run", "id"]).take(matches)
                yield candidates.append_column(
                    "other_id", batch["id"].take(matches + offset)
                )

    def _likely(
        self, sketches: np.ndarray, rows: np.ndarray, offset: int
    ) -> np.ndarray:
        match_counts = (sketches[rows] == sketches[rows + offset]).sum(axis=1)
        return rows[match_counts >= self._less_errors(4) * NUM_MIN_HASHES]


def _partition_by_path(df: DataFrame) -> DataFrame:
    return df.repartition("path").sortWithinPartitions("path", "id")


def _get_sketch_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return Ragged.of_bytes(batch["sketch"]).values.reshape(-1, NUM_MIN_HASHES)


def _iter_bucket_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, int]]:
    """Yield ``(rows, offset)`` per offset, where ``rows`` share a bucket with ``rows + offset``."""
    paths = np.append(batch["path"].to_numpy(), ~batch["path"][-1].as_py())
    rows, offset = np.arange(len(batch)), 1
    while len(rows := rows[paths[rows] == paths[rows + offset]]):
        yield rows, offset
        offset += 1


def _build_root_paths(signatures: DataFrame, runs: list[int]) -> DataFrame:
    path = F.xxhash64("run", F.col("tokens")[F.col("run") % NUM_MIN_HASHES]).alias(
        "path"
    )
    exploded_df = signatures.withColumn("run", F.explode(F.lit(runs)))
    return exploded_df.select("id", "sketch", "bits", "run", path)
