"""Detect near-duplicate documents with a Jaccard similarity self-join on word n-grams.

Documents with identical n-gram sets are deduplicated first. The chosen-path join then assigns the
sets to candidate groups. Only the candidates are read again, and they are compared exactly, so
there are no false positives. Large, sparse groups, such as a long series of revisions, skip the
all-pairs comparison: only their candidate pairs are compared, each in its first shared bucket.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.functions.amounts import zero_if_null
from branchwise.llm.arrays import slice_batches
from branchwise.llm.chosen_path import (
    SIGNATURE_SCHEMA,
    Buckets,
    ChosenPaths,
    build_signature_columns,
)
from branchwise.llm.exact_links import exact_links, compute_pair_links
from branchwise.llm.rows import ROW_KEY, select_keyed_texts, apply_document_facts
from branchwise.llm.shingles import (
    compute_min_hashes,
    compute_set_digests,
    build_shingle_sets,
)
from branchwise.llm.workers import Batches, map_batches
from branchwise.operators.components import find_connected_components
from branchwise.operators.joins import lookup, semi_join
from branchwise.scratch import Workspace, spool

# Broadcast narrow numeric tables of up to this many rows to avoid shuffling the texts.
MAX_BROADCAST_ROWS = 500_000


def compute_jaccard_classes(
    docs: DataFrame,
    width: int = 5,
    paths: ChosenPaths = ChosenPaths(),
    block_sets: int = 2048,
) -> DataFrame:
    """Return one row per ``doc_id``, with ``class_id``, ``n_links`` and ``n_copies``.

    Two documents are linked if the sets of ``width``-word n-grams from their full texts have a
    Jaccard similarity of at least ``paths.threshold``. ``n_links`` counts the linked documents, and
    ``n_copies`` counts those with an identical set. ``class_id`` is the smallest id in the
    document's connected component.

    Words are split on ASCII whitespace. A text with fewer than ``width`` words is a single n-gram,
    so null and empty texts are duplicates of each other. Rows with a null id are ignored. Rows that
    share an id are treated as one document, using the text with the smallest hash. Other columns
    are ignored, and empty input produces an empty result.
    """
    return _compute_classes(docs, width, paths, block_sets).select(
        F.col("doc").alias("doc_id"), "class_id", "n_links", "n_copies"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    paths: ChosenPaths = ChosenPaths(),
    block_sets: int = 2048,
) -> DataFrame:
    """Keep the row with the smallest id in each class from :func:`compute_jaccard_classes`.

    Rows with a null id are always kept. All columns are preserved unchanged, regardless of name.
    """
    classes = _compute_classes(docs, width, paths, block_sets)
    duplicates = classes.filter("class_id <> doc OR rows > 1").select(
        *ROW_KEY, "class_id"
    )

    def select_representatives(rows: DataFrame, duplicate: Column) -> DataFrame:
        unique_rows = rows.filter(duplicate["doc"].isNull())
        if classes.filter("rows > 1").isEmpty():
            return unique_rows
        is_selected_version = duplicate["version"] == F.expr(ROW_KEY["version"])
        repeated_id_rows = rows.filter(
            (duplicate["class_id"] == duplicate["doc"]) & is_selected_version
        )
        return unique_rows.union(repeated_id_rows.dropDuplicates(["doc_id"]))

    return apply_document_facts(
        docs,
        _broadcast_if_small(duplicates),
        select_representatives,
        {"doc": "bigint(doc_id)"},
    )


def _compute_classes(
    docs: DataFrame, width: int, paths: ChosenPaths, block_sets: int
) -> DataFrame:
    texts = select_keyed_texts(docs.filter(F.col("doc_id").isNotNull()))
    key_columns = list(ROW_KEY)
    with Workspace(docs.sparkSession) as work:
        schema = f"doc long, version int, digest binary, {SIGNATURE_SCHEMA}"
        signatures = work.spool(
            map_batches(texts, partial(_compute_signatures, width=width), schema)
        )
        documents = work.spool(_group_exact_duplicates(signatures))

        buckets = paths.buckets(_deduplicate_signatures(signatures, documents), work)
        groups, pairs = _find_candidates(paths, buckets, work)
        candidates = work.spool(
            documents.filter("id = doc").join(groups, "id").drop("rows")
        )
        candidate_texts = (
            texts.join(_broadcast_if_small(candidates), key_columns)
            .drop(*key_columns)
            .dropDuplicates(["id"])
        )
        schema = "id long, copies long, group_id long, shingles array<long>"
        sets = work.spool(
            map_batches(
                candidate_texts, partial(_build_shingle_batches, width=width), schema
            )
        )

        links = exact_links(
            _drop_singleton_groups(sets, pairs), paths.threshold, block_sets, work
        )
        if pairs is not None:
            links = links.unionByName(
                work.spool(compute_pair_links(sets, pairs, paths.threshold))
            )
        classes = find_connected_components(links.select("id", "other_id"))
        link_counts = (
            links.groupBy("id")
            .agg(F.sum("links").alias("links"))
            .join(classes, "id", "left")
        )
        return spool(
            lookup(documents, link_counts, ["id"]).select(
                *key_columns,
                "rows",
                F.coalesce("group_id", "id").alias("class_id"),
                (zero_if_null("links") + F.col("copies") - 1).alias("n_links"),
                (F.col("copies") - 1).alias("n_copies"),
            )
        )


def _find_candidates(
    paths: ChosenPaths, buckets: Buckets, work: Workspace
) -> tuple[DataFrame, DataFrame | None]:
    """Return the ``group_id`` of each candidate set, and any pairs to compare across groups.

    A group is sparse if more than ``2 * paths.bucket_limit`` of its sets are not in
    ``buckets.alike``. It is then split into the connected components of those buckets, plus
    singletons.
    """
    groups = _assign_groups(paths.ties(buckets))
    unmatched_sets = groups.join(
        buckets.alike.select("id").distinct(), "id", "left_anti"
    )
    sparse_groups = (
        unmatched_sets.groupBy("group_id")
        .count()
        .filter(F.col("count") > 2 * paths.bucket_limit)
    )
    if not sparse_groups.count():
        return groups, None
    members = semi_join(groups, sparse_groups, ["group_id"]).select("id")
    subgroups = members.join(
        _assign_groups(buckets.alike.join(members, "id")), "id", "left"
    )
    subgroups = work.spool(
        subgroups.withColumn("group_id", F.coalesce("group_id", "id"))
    )
    pairs = work.spool(paths.pairs(buckets.small.join(subgroups, "id")))
    return groups.join(subgroups, "id", "left_anti").unionByName(subgroups), pairs


def _assign_groups(edges: DataFrame) -> DataFrame:
    components = find_connected_components(edges)
    return components.union(components.select("group_id", "group_id").distinct())


def _drop_singleton_groups(sets: DataFrame, pairs: DataFrame | None) -> DataFrame:
    """Drop groups with a single set, which only occur after splitting a sparse group."""
    return (
        sets
        if pairs is None
        else semi_join(sets, sets.filter("id <> group_id"), ["group_id"])
    )


def _group_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return each document's ``rows`` count, with its set's minimum ``id`` and ``copies`` count."""
    documents = signatures.groupBy("doc").agg(
        F.min("version").alias("version"),
        F.min_by("digest", "version").alias("digest"),
        F.count("*").alias("rows"),
    )
    sets = documents.groupBy("digest").agg(
        F.min("doc").alias("id"), F.count("*").alias("copies")
    )
    return lookup(documents, sets, ["digest"], "inner").drop("digest")


def _deduplicate_signatures(signatures: DataFrame, documents: DataFrame) -> DataFrame:
    """Keep the signature of each set's lowest-id document. Only duplicates need a lookup."""
    duplicates = documents.filter("id <> doc OR rows > 1").selectExpr(
        "doc", "id", "version AS chosen"
    )
    joined = signatures.join(_broadcast_if_small(duplicates), "doc", "left")
    representatives = joined.filter("id IS NULL OR (id = doc AND version = chosen)")
    return representatives.withColumn("id", F.col("doc"))


def _compute_signatures(batches: Batches, width: int) -> Batches:
    for batch in slice_batches(batches):
        sets = build_shingle_sets(batch["text"], width)
        columns = {name: batch[name] for name in ROW_KEY} | {
            "digest": compute_set_digests(sets)
        }
        yield pa.record_batch(
            columns | build_signature_columns(compute_min_hashes(sets))
        )


def _build_shingle_batches(batches: Batches, width: int) -> Batches:
    for batch in slice_batches(batches):
        shingles = build_shingle_sets(batch["text"], width).as_lists()
        yield batch.select(["id", "copies", "group_id"]).append_column(
            "shingles", shingles
        )


def _broadcast_if_small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows
