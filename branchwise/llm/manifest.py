"""Merkle manifests: one root digest for a dataset, and a short inclusion proof for any row.

Each group of rows, such as a language, has its own tree. The roots of these trees (*subroots*) are
the leaves of the *top tree*. Trees are partitioned into *tiles* of consecutive positions. All work
is done per tile, so group sizes can be arbitrarily skewed.

Proofs are generated in batches rather than leaf by leaf. For the requested leaves in each tile, the
multiproof coordinates are computed and those nodes are fetched in one join. The shared interior
nodes are then derived and expanded locally into individual proofs.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from branchwise.llm import octopus
from branchwise.llm.arrays import Ragged
from branchwise.llm.workers import Batches, map_batches
from branchwise.operators.joins import lookup
from branchwise.operators.ordered import with_rank
from branchwise.scratch import spool
from branchwise.session import run_concurrently

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# A tile has 2 ** TILE_HEIGHT positions. The tile size does not affect any digest.
TILE_HEIGHT = 10
TOP_TREE_ID = -1

_TILE_KEY_COLUMNS = ["tree", "tile"]
_NODE_KEY_COLUMNS = ["tree", "level", "position"]
_NODES_SCHEMA = "tree long, level long, position long, digest string"
_PROOF_SCHEMA = "subroot string, proof array<struct<sibling string, on_left boolean>>"
_PROOF_STEP_TYPE = pa.struct({"sibling": pa.string(), "on_left": pa.bool_()})


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    texts = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, without needing the rest of the manifest."""

    def compute_parent(node: Column, step: Column) -> Column:
        sibling = F.coalesce(step["sibling"], F.lit(""))
        pair = F.when(step["on_left"], F.concat(sibling, node)).otherwise(
            F.concat(node, sibling)
        )
        return F.sha2(pair, 256)

    return F.aggregate(proof, leaf, compute_parent)


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root`` (null if empty) and the tables used to build inclusion proofs.

    ``leaves`` has ``doc_id``, ``leaf``, ``tree``, ``position`` and the tree's ``width``. ``nodes``
    has the coordinates and ``digest`` of all other nodes. ``trees`` is the number of groups.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    trees: int
    fields: Sequence[str]

    @classmethod
    def build(
        cls, docs: DataFrame, fields: Sequence[str] = FIELDS, group_col: str = "lang"
    ) -> "Manifest":
        """Build a manifest with one leaf per row, hashing ``fields`` in full and no other columns.

        Groups are sorted ascending, as are the ``doc_id`` values within each, both with nulls
        first. Null and empty fields hash differently. Rows with the same id are sorted by digest,
        and each duplicate row gets its own leaf.
        """
        # Wrap the group key in a struct to make it null-safe.
        hashed_df = spool(
            _hash_documents(
                docs, fields, F.struct(F.col(group_col).alias("name")).alias("group")
            )
        )
        widths = hashed_df.groupBy("group").agg(F.count("*").alias("width"))
        indexed_df, groups = run_concurrently(
            docs.sparkSession,
            lambda: _add_row_index(
                hashed_df, ["group"], ["doc_id", "leaf"], "position"
            ),
            lambda: spool(_add_row_index(widths, [], ["group"], "tree")),
        )
        leaves = spool(lookup(indexed_df, groups, ["group"], "inner").drop("group"))
        num_trees, max_width = groups.agg(F.count("*"), F.max("width")).first()

        leaf_nodes = leaves.selectExpr(
            "tree", "0L AS level", "position", "leaf AS digest", "width"
        )
        group_nodes = _build_merkle_trees(leaf_nodes, max_width or 1)
        subroots = group_nodes.filter(_is_root()).withColumns(
            {
                "position": F.col("tree"),
                "tree": F.lit(TOP_TREE_ID).cast("long"),
                "level": F.lit(0).cast("long"),
                "width": F.lit(num_trees).cast("long"),
            }
        )
        top_tree = _build_merkle_trees(subroots, num_trees or 1)
        root_row = top_tree.filter(_is_root()).first()
        nodes = group_nodes.filter("level > 0").unionByName(top_tree).drop("width")
        return cls(leaves, nodes, root_row and root_row.digest, num_trees, list(fields))

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder. The root is written last as a completion marker."""
        self.leaves.write.parquet(f"{folder}/leaves")
        self.nodes.write.parquet(f"{folder}/nodes")
        metadata = {"root": F.lit(self.root).cast("string"), "trees": F.lit(self.trees)}
        single_row_df = self.leaves.sparkSession.range(1, numPartitions=1)
        single_row_df.select(F.lit(self.fields).alias("fields")).withColumns(
            metadata
        ).write.parquet(f"{folder}/root")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest":
        metadata = spark.read.parquet(f"{folder}/root").first().asDict()
        leaves, nodes = (
            spark.read.parquet(f"{folder}/{name}") for name in ("leaves", "nodes")
        )
        return cls(leaves, nodes, **metadata)

    def multiproofs(self, target_leaves: DataFrame) -> DataFrame:
        """Fetch each proof ``node`` not derivable from the given leaves, per ``tree`` and ``tile``."""
        tiles = (
            _assign_tiles(target_leaves)
            .groupBy(*_TILE_KEY_COLUMNS, "width")
            .agg(F.collect_set("position").alias("positions"))
        )
        find_missing = partial(_find_missing_coordinates, trees=self.trees)
        schema = "asker long, tile long, tree long, level long, position long"
        leaf_nodes = self.leaves.selectExpr(
            "tree", "0L AS level", "position", "leaf AS digest"
        )
        all_nodes = self.nodes.unionByName(leaf_nodes)
        return lookup(
            map_batches(tiles, find_missing, schema),
            all_nodes,
            _NODE_KEY_COLUMNS,
            "inner",
        ).select(
            F.col("asker").alias("tree"),
            "tile",
            F.struct(*_NODE_KEY_COLUMNS, "digest").alias("node"),
        )

    def prove(self, target_leaves: DataFrame) -> DataFrame:
        """Add ``subroot`` and ``proof`` columns to some or all rows of ``leaves``.

        A proof lists each ``sibling`` from the leaf through its subroot to the root, and whether
        it is ``on_left``. A missing sibling is null. Other columns are preserved.
        """
        rows = _assign_tiles(target_leaves).select(
            *_TILE_KEY_COLUMNS,
            "width",
            "position",
            "leaf",
            F.struct(*target_leaves.columns).alias("row"),
        )
        schema = StructType([rows.schema["row"], *StructType.fromDDL(_PROOF_SCHEMA)])
        tiles = rows.groupBy(*_TILE_KEY_COLUMNS).cogroup(
            self.multiproofs(target_leaves).groupBy(*_TILE_KEY_COLUMNS)
        )
        num_trees = self.trees
        proofs_df = tiles.applyInArrow(
            lambda leaves, nodes: _expand_multiproof(leaves, nodes, num_trees), schema
        )
        passthrough_cols = target_leaves.drop("subroot", "proof").columns
        return proofs_df.select(
            *(F.col("row")[name].alias(name) for name in passthrough_cols),
            "subroot",
            "proof",
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the dataset, returning one row per leaf and per unmatched input row.

        Each leaf has its proof, the ``root``, and the ``folded_root`` recomputed from the proof and
        the input row with that id. The row is ``verified`` if the roots match. ``status`` is
        ``intact``, ``changed``, ``missing`` from the copy, or ``unlisted`` in the manifest. Rows
        with duplicate or null ids are paired with the corresponding leaves in digest order.
        """
        hashed_df = spool(_hash_documents(docs, self.fields))
        combined_df = self.leaves.unionByName(hashed_df, allowMissingColumns=True)
        tagged_df = combined_df.withColumn("listed", F.col("tree").isNotNull())
        pairs = spool(
            _add_row_index(tagged_df, ["doc_id", "listed"], ["leaf"], "number")
            .groupBy("doc_id", "number")
            .agg(
                F.max(F.when(F.col("listed"), F.col("leaf"))).alias("leaf"),
                F.max(F.when(~F.col("listed"), F.col("leaf"))).alias("found"),
                *(F.max(name).alias(name) for name in ("tree", "position", "width")),
            )
        )
        rows = self.prove(pairs.filter("leaf IS NOT NULL")).unionByName(
            pairs.filter("leaf IS NULL"), allowMissingColumns=True
        )
        is_verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        status = (
            F.when(F.col("leaf").isNull(), "unlisted")
            .when(F.col("found").isNull(), "missing")
            .when(is_verified, "intact")
            .otherwise("changed")
        )
        root_cols = {
            "root": F.lit(self.root).cast("string"),
            "folded_root": folded_root(F.col("found"), F.col("proof")),
        }
        result_df = rows.withColumns(root_cols).withColumns(
            {"verified": is_verified, "status": status}
        )
        return result_df.select(
            "doc_id", "leaf", "subroot", "proof", *root_cols, "verified", "status"
        )


def _hash_documents(
    docs: DataFrame, fields: Sequence[str], *extra_cols: Column
) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), leaf_digest(fields).alias("leaf"), *extra_cols
    )


def _add_row_index(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row index per key. Duplicate rows get distinct indices and may span tasks."""
    with_tiebreaker = rows.withColumn("_copy", F.monotonically_increasing_id())
    ranked_df = with_rank(with_tiebreaker, key, [*order, "_copy"], name)
    return ranked_df.withColumn(name, F.col(name).cast("long") - 1).drop("_copy")


def _assign_tiles(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("tile", F.shiftright("position", TILE_HEIGHT))


def _is_root() -> Column:
    return F.expr("width <= shiftleft(1L, int(level))")


def _build_merkle_trees(leaf_nodes: DataFrame, max_width: int) -> DataFrame:
    """Return the leaves and all their ancestors, building ``TILE_HEIGHT`` levels per Spark pass."""
    node_dfs = [leaf_nodes]
    for level in range(0, octopus.get_tree_height(max_width), TILE_HEIGHT):
        base_nodes = _assign_tiles(
            node_dfs[-1].filter((F.col("level") == level) & ~_is_root())
        )
        digests = F.map_from_entries(F.collect_list(F.struct("position", "digest")))
        tiles = base_nodes.groupBy(*_TILE_KEY_COLUMNS, "width").agg(
            digests.alias("digests")
        )
        compute_ancestors = partial(
            _compute_ancestor_nodes, levels=range(level + 1, level + TILE_HEIGHT + 1)
        )
        node_dfs.append(
            spool(map_batches(tiles, compute_ancestors, f"{_NODES_SCHEMA}, width long"))
        )
    return reduce(DataFrame.unionByName, node_dfs)


def _compute_ancestor_nodes(tiles: Batches, levels: range) -> Batches:
    for batch in filter(len, tiles):
        nodes = []
        for tile in batch.to_pylist():
            digests, tree, width = dict(tile["digests"]), tile["tree"], tile["width"]
            for level in range(
                levels.start, min(levels.stop, octopus.get_tree_height(width) + 1)
            ):
                digests = octopus.parents(digests)
                nodes += [(tree, level, *node, width) for node in digests.items()]
        yield _to_record_batch(nodes, *_NODE_KEY_COLUMNS, "digest", "width")


def _find_missing_coordinates(tiles: Batches, trees: int) -> Batches:
    for batch in tiles:
        coordinates = []
        for tile in batch.to_pylist():
            tree = tile["tree"]
            leaves_by_tree = {
                tree: (tile["positions"], tile["width"]),
                TOP_TREE_ID: ([tree], trees),
            }
            for node_tree, leaves in leaves_by_tree.items():
                nodes = octopus.find_missing_nodes(*leaves)
                coordinates += [
                    (tree, tile["tile"], node_tree, *node) for node in nodes
                ]
        if coordinates:
            yield _to_record_batch(coordinates, "asker", "tile", *_NODE_KEY_COLUMNS)


def _expand_multiproof(leaves: pa.Table, multiproof: pa.Table, trees: int) -> pa.Table:
    """Compute the subroot and an individual proof for each leaf in one tile."""
    proof_nodes = defaultdict(lambda: defaultdict(dict))
    for node in multiproof["node"].to_pylist():
        proof_nodes[node["tree"]][node["level"]][node["position"]] = node["digest"]
    tree, width = (leaves[name][0].as_py() for name in ("tree", "width"))
    positions = leaves["position"].to_numpy()
    num_leaves = len(leaves)
    leaf_digests = dict(
        zip(positions.tolist(), leaves["leaf"].to_pylist(), strict=True)
    )
    group_levels = octopus.derive_levels(leaf_digests, proof_nodes[tree], width)
    subroot = group_levels[-1][0]
    top_levels = octopus.derive_levels({tree: subroot}, proof_nodes[TOP_TREE_ID], trees)

    levels = list(octopus.iter_proof_steps(group_levels, positions))
    levels += octopus.iter_proof_steps(top_levels, np.full(num_leaves, tree))
    steps = pa.concat_arrays([pa.array([], _PROOF_STEP_TYPE), *levels])
    steps_by_leaf = steps.take(
        np.arange(len(steps)).reshape(len(levels), num_leaves).T.ravel()
    )
    proofs = Ragged(steps_by_leaf, np.arange(num_leaves + 1) * len(levels)).as_lists()
    return pa.table(
        {
            "row": leaves["row"],
            "subroot": pa.repeat(subroot, num_leaves),
            "proof": proofs,
        }
    )


def _to_record_batch(rows: list[tuple], *names: str) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows, strict=True)), names)
