"""Substring deduplication removes the same words as a brute-force sliding-window reference."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from branchwise.llm import queries
from branchwise.llm.arrays import splitmix64_mix
from branchwise.llm.recompression import compute_top_symbols, find_window_anchors
from branchwise.llm.substrings import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    documents,
    random_text,
)
from tests.support import settings as session_settings


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_substring_dedup(rows, window):
    seen, retained_by_id = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        retained_by_id[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    return retained_by_id


def make_overlapping_texts(seed):
    """Yield (doc_id, text) rows with shared passages, repeating patterns and unordered ids."""
    rng = random.Random(seed)
    passages = [
        random_text(i, 90, vocab_size).split()
        for i, vocab_size in enumerate([2, 3, 50, 9999, 9999])
    ]
    passages += [["la"] * 90, ["tick", "tock"] * 45, random_text(9, 7).split() * 13]
    for doc_id in rng.sample(range(100, 9999), 150):
        words = []
        for _ in range(rng.randrange(6)):
            start = rng.randrange(60)
            words += rng.choice(passages)[
                start : start + rng.choice([3, 19, 20, 21, 45])
            ]
            words += random_text(rng.random(), rng.choice([0, 1, 25])).split()
        yield doc_id, "".join(
            word + rng.choice([" ", " ", "\n", " \t"]) for word in words
        )


@settings(deadline=None, max_examples=200)
@given(st.integers(1, 40), st.integers(1, 30), st.integers(0, 2**32))
def test_equal_windows_get_the_same_anchor(vocab_size, window, seed):
    rng = np.random.default_rng(seed)
    shared = rng.integers(vocab_size, size=window + 3)
    parts = [
        part
        for _ in range(9)
        for part in (shared, rng.integers(vocab_size, size=rng.integers(9)))
    ]
    word_hashes = splitmix64_mix((np.concatenate(parts) + seed).astype(np.uint64))
    starts, lengths = find_window_anchors(word_hashes, window)
    anchors = {}
    for i in range(len(word_hashes) - window + 1):
        anchor = (starts[i] - i, lengths[i])
        assert anchor[0] >= 0 and sum(anchor) <= window
        assert (
            anchors.setdefault(word_hashes[i : i + window].tobytes(), anchor) == anchor
        )


def test_many_windows_share_an_anchor():
    starts, _ = find_window_anchors(
        splitmix64_mix(np.arange(50_000, dtype=np.uint64)), 20
    )
    assert len(np.unique(starts)) < 50_000 / 8


@pytest.mark.parametrize(("window", "partitions"), [(20, 1), (20, 16), (1, 3), (50, 3)])
def test_dedup_matches_brute_force(spark, window, partitions):
    long_text = random_text(1, 200_000)
    rows = [
        *make_overlapping_texts(window),
        *enumerate([*EDGE_CASE_TEXTS, f"{long_text} {long_text[:9000]}"]),
    ]
    expected = reference_substring_dedup(rows, window)
    result = remove_repeats(documents(spark, rows, partitions), window).collect()
    assert {row.doc_id: split_words(row.text) for row in result} == expected
    for row in result:
        assert row.n_words - row.n_removed == len(expected[row.doc_id])
        assert row.n_removed == sum(span.end - span.start for span in row.removed)


def test_dedup_across_arrow_batches_matches_brute_force(spark):
    rows = list(make_overlapping_texts(7))
    expected = reference_substring_dedup(rows, 20)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        result = remove_repeats(documents(spark, [*rows, *rows[::3]], 2)).collect()
    assert len(result) == len(rows) + len(rows[::3])
    assert all(split_words(row.text) == expected[row.doc_id] for row in result)


def test_handles_whitespace_and_duplicate_or_null_ids(spark):
    rows = [
        (1, " a b  c\n"),
        (1, " a b  c\n"),
        (2, "x\n\na b\tc y  z"),
        (3, "u v a b c\n"),
        (3, " a b c "),
        (None, "a b c w"),
        (4, None),
    ]
    result_df = remove_repeats(documents(spark, rows), window=3, counts=False)
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected = [
        *rows[:2],
        (2, "x\n\ny  z"),
        (3, "u v"),
        (3, ""),
        (None, "w"),
        (4, None),
    ]
    assert sorted(repr(row[:2]) for row in result_df.collect()) == sorted(
        map(repr, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    texts = dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
    expected = []
    for doc_id, retained in reference_substring_dedup(texts.items(), 20).items():
        num_words = len(split_words(texts[doc_id]))
        expected.append(
            (
                doc_id,
                num_words,
                num_words - len(retained),
                sha256(" ".join(retained).encode()).hexdigest(),
            )
        )
    assert sorted(queries.substring_dedup(spark, medium_dir).collect()) == expected


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=25))
def test_spans_share_a_symbol_iff_their_words_match(words):
    spans = [(start, end) for end in range(len(words) + 1) for start in range(end)]
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    symbols = compute_top_symbols(
        splitmix64_mix(np.array(words, np.uint64)), starts, ends - starts
    ).tolist()
    ngrams = [tuple(words[start:end]) for start, end in spans]
    assert len(set(symbols)) == len(set(ngrams)) == len(set(zip(symbols, ngrams)))
