"""Manifests and proofs match a reference Merkle tree, and multiproofs have no redundant nodes."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from branchwise.llm import manifest, octopus
from branchwise.llm.manifest import Manifest, folded_root, leaf_digest
from tests.llm import plain_merkle
from tests.llm.corpus import CONFLICTING_COLUMNS, edge_case_rows
from tests.support import row_multiset

# The last two keys would sort in the opposite order in UTF-16.
GROUP_SIZES = {None: 3, "": 1, "de": 2, "en": 37, "Zu": 8, "～": 5, "\U0001f642": 9}


def make_dataset():
    languages = [name for name, size in GROUP_SIZES.items() for _ in range(size)]
    regular_rows = [
        (900 - 7 * n, "web", lang, n, f"text {n}") for n, lang in enumerate(languages)
    ]
    return regular_rows + [
        (doc_id, None, "en", None, text) for doc_id, text in edge_case_rows()
    ]


def table(spark, rows):
    extra_columns = [
        *CONFLICTING_COLUMNS,
        "tree",
        "tile",
        "position",
        "width",
        "group",
        "proof",
        "root",
        "status",
    ]
    docs = spark.createDataFrame(rows, plain_merkle.SCHEMA)
    return docs.withColumns(dict.fromkeys(extra_columns, F.lit("ignored")))


def count_proofs(rows):
    return Counter(
        (row.doc_id, row.leaf, row.subroot, *map(tuple, row.proof)) for row in rows
    )


def count_reference_proofs(entries):
    return Counter(
        (entry.row[0], entry.leaf, entry.subroot, *entry.proof) for entry in entries
    )


@pytest.fixture(scope="module")
def built(spark):
    """Build a manifest with tile size 4 so larger subtrees and the top tree take several rounds."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(manifest, "TILE_HEIGHT", 2)
        yield Manifest.build(table(spark, make_dataset()))


def test_intact_copy_verifies_and_matches_reference_proofs(spark, built):
    expected = list(plain_merkle.build_manifest_entries(make_dataset()))
    results = built.verify(table(spark, make_dataset()[::-1])).collect()
    assert count_proofs(results) == count_reference_proofs(expected)
    outcomes = {
        (row.root, row.folded_root, row.verified, row.status) for row in results
    }
    assert outcomes == {(expected[0].root, expected[0].root, True, "intact")}


def test_verify_distinguishes_changed_missing_and_added_rows(spark, built):
    missing_row, changed_row, *other_rows = make_dataset()
    tampered_rows = [
        (*changed_row[:-1], ""),
        *other_rows,
        other_rows[0],
        (5000, "web", "en", 0, "new"),
    ]
    failed_df = built.verify(table(spark, tampered_rows)).filter("NOT verified")
    assert row_multiset(failed_df, "doc_id", "status") == {
        (missing_row[0], "missing"): 1,
        (changed_row[0], "changed"): 1,
        (other_rows[0][0], "unlisted"): 1,
        (5000, "unlisted"): 1,
    }


def test_proofs_from_saved_manifest_verify_against_root_alone(spark, built, tmp_path):
    built.save(f"{tmp_path}/manifest")
    loaded = Manifest.load(spark, f"{tmp_path}/manifest")
    proofs_df = loaded.prove(loaded.leaves.filter("doc_id > 100 AND doc_id % 3 = 0"))
    entries = plain_merkle.build_manifest_entries(make_dataset())
    expected = [
        entry
        for entry in entries
        if (entry.row[0] or 0) > 100 and entry.row[0] % 3 == 0
    ]
    assert count_proofs(proofs_df.collect()) == count_reference_proofs(expected)
    docs_with_proofs = (
        table(spark, make_dataset())
        .drop("proof")
        .join(proofs_df.select("doc_id", "proof"), "doc_id")
    )
    assert row_multiset(
        docs_with_proofs, folded_root(leaf_digest(), F.col("proof"))
    ) == {(built.root,): len(expected)}


def test_full_tile_multiproof_fetches_one_node_per_higher_level(built):
    largest_tree = list(GROUP_SIZES).index("en") + 1
    tile_df = built.leaves.filter(f"tree = {largest_tree} AND position < 4")
    fetched = row_multiset(built.multiproofs(tile_df), "node.tree", "node.level")
    subtree_nodes = [(largest_tree, level) for level in (2, 3, 4, 5)]
    top_tree_nodes = [(-1, level) for level in (0, 1, 2)]
    assert fetched == Counter(subtree_nodes + top_tree_nodes)


@settings(deadline=None)
@given(st.data(), st.integers(1, 70))
def test_multiproof_is_sufficient_and_minimal(data, width):
    positions = data.draw(st.sets(st.integers(0, width - 1), min_size=1))
    levels = plain_merkle.build_tree_levels(
        [plain_merkle.digest(str(leaf)) for leaf in range(width)]
    )
    fetched, covered = {}, list(positions)
    for level, position in octopus.find_missing_nodes(positions, width):
        fetched.setdefault(level, {})[position] = levels[level][position]
        covered += range(position << level, min(position + 1 << level, width))
    assert sorted(covered) == list(range(width))
    leaves = {position: levels[0][position] for position in positions}
    assert octopus.derive_levels(leaves, fetched, width)[-1] == {0: levels[-1][0]}


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None, None)]], ids=["none", "one"]
)
def test_empty_and_single_row_datasets(spark, rows):
    small_manifest = Manifest.build(table(spark, rows))
    assert small_manifest.root == (plain_merkle.digest("1:1----") if rows else None)
    results = small_manifest.verify(table(spark, rows)).collect()
    assert [(row.proof, row.verified) for row in results] == [([], True)] * len(rows)
