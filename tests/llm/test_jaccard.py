"""The chosen-path join finds the same links and classes as a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from branchwise.llm import jaccard, queries
from branchwise.llm.chosen_path import ChosenPaths
from branchwise.llm.jaccard import drop_near_duplicates, compute_jaccard_classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    documents,
    random_text,
)


def brute_force_jaccard(rows, threshold=0.8):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        shingles[doc_id] = {
            hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))
        }
    classes, link_counts = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if min(len(left), len(right)) < threshold * max(len(left), len(right)) - 1:
            continue
        overlap = len(left & right)
        if overlap / (len(left) + len(right) - overlap) >= threshold:
            link_counts[left_id] += 1
            link_counts[right_id] += 1
            low, high = sorted([classes[left_id], classes[right_id]])
            if low != high:
                classes = {
                    doc_id: low if class_id == high else class_id
                    for doc_id, class_id in classes.items()
                }
    return {doc_id: (classes[doc_id], link_counts[doc_id]) for doc_id in shingles}


def mutate_text(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_near_duplicate_groups():
    """Build duplicates, tight and loose clusters, a chain, boilerplate and threshold edge cases."""
    chain = random_text(4, 400).split()
    boundary = random_text(6, 104).split()
    texts = [random_text(1, 80)] * 40
    texts += [mutate_text(random_text(2, 300), 1, seed // 2) for seed in range(90)]
    texts += [mutate_text(random_text(3, 200), seed % 9, seed) for seed in range(90)]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 300, 9)]
    texts += [
        f"{random_text(5, 60)} {random_text(100 + seed, 70)}" for seed in range(90)
    ]
    texts += [" ".join(boundary[:count]) for count in (104, 84, 67)]
    texts += [
        random_text(7, 50_000),
        mutate_text(random_text(7, 50_000), 500, 0),
        *EDGE_CASE_TEXTS,
    ]
    return list(
        zip(random.Random(0).sample(range(-500, 5000), len(texts)), texts, strict=True)
    )


def found(classes_df):
    return {row.doc_id: (row.class_id, row.n_links) for row in classes_df.collect()}


@pytest.mark.parametrize("threshold", [0.8, 0.6])
def test_bucket_splitting_and_tiling_preserve_all_links(spark, threshold):
    rows = make_near_duplicate_groups()
    paths = ChosenPaths(threshold, bucket_limit=12)
    classes_df = compute_jaccard_classes(
        documents(spark, rows), paths=paths, block_sets=16
    )
    assert found(classes_df) == brute_force_jaccard(rows, threshold)


def test_long_revision_chain_limits_exact_comparison_to_dense_cluster(
    spark, monkeypatch
):
    """Each text overlaps the next, and the first also has many near-duplicates."""
    words = random_text(4, 9100).split()
    compared_counts = []
    exact_links = jaccard.exact_links
    texts = [" ".join(words[i : i + 100]) for i in range(0, 9000, 9)]
    rows = list(
        enumerate(texts + [mutate_text(texts[0], 1, seed) for seed in range(150)])
    )

    def spy_exact_links(sets_df, *args):
        compared_counts.append(sets_df.count())
        return exact_links(sets_df, *args)

    monkeypatch.setattr(jaccard, "exact_links", spy_exact_links)
    paths = ChosenPaths(recall=0.99999, bucket_limit=50)
    assert found(
        compute_jaccard_classes(documents(spark, rows), paths=paths)
    ) == brute_force_jaccard(rows)
    assert 150 <= compared_counts[0] < 170


def test_report_matches_brute_force_on_sample_data(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    rows = zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    assert found(queries.jaccard_join(spark, medium_dir)) == brute_force_jaccard(rows)


def test_deduplication_keeps_one_row_per_class(spark):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    rows = [
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (8, other_text),
        (None, other_text),
        (2, None),
        (3, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (9, "one"), (9, "two")])
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "2",
        "5",
        "8",
        "9",
        "None",
    ]


def test_empty_table_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
