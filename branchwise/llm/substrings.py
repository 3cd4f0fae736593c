"""Corpus-wide substring deduplication based on recompression symbols.

Fingerprinting every window would shuffle several times the size of the corpus. Instead:

1. **Detect.** Recompression gives each window an anchor, which about ten consecutive windows share.
   Such a *segment* is shuffled as one row with two symbols: its anchor hash and its content hash.
   If no other segment has that anchor, its windows are unique. If an earlier segment has both
   hashes, they are duplicates.
2. **Verify.** Segments that share an anchor but differ in content, usually at the ends of a long
   duplicate, are compared window by window.
3. **Remove** the duplicate windows from the texts.

There are no false negatives. Words are considered equal if their 64-bit hashes match, and segments
if two 64-bit symbols match. Each batch of texts is deduplicated internally first, and then against
the keys its task has already emitted, so common passages do not become hot keys.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchwise.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    differs_from_previous,
    splitmix64_mix,
    slice_batches,
    iter_text_slices,
)
from branchwise.llm.recompression import compute_top_symbols, find_window_anchors
from branchwise.llm.rows import ROW_KEY, select_keyed_texts, apply_document_facts
from branchwise.llm.sent_keys import EmittedKeyCache
from branchwise.llm.words import Words, split_words
from branchwise.llm.workers import Batches, map_batches, sanitised_text
from branchwise.operators.joins import lookup
from branchwise.scratch import Workspace, spool

_OPEN, _REPEATED, _SUSPECT = range(3)
# A span packs consecutive windows into a long: start in the upper half, count in the lower half.
_HALF_BITS = 32
_SEGMENTS_SCHEMA = (
    "key long, content long, doc long, version int, span long, verdict byte"
)
_DEDUPLICATED_TEXT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, end long>>"


def remove_repeats(docs: DataFrame, window: int = 20, counts: bool = True) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs earlier.

    Words are delimited by ASCII whitespace. Earlier means a smaller ``doc_id``, or an earlier start
    in the same text; all windows are compared on the original input. The remaining text keeps its
    spacing. With ``counts``, adds ``n_words``, ``n_removed`` and the ``removed`` word ranges.

    Every row is kept; a null text stays null and has no words. Null ids sort last. Rows that share
    an id are ordered by a hash of their text, and identical ones count as one document and get the
    same result. Other columns are preserved unless an added column has the same name. Empty input
    gives empty output.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    texts = select_keyed_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        segments = map_batches(
            texts, partial(_extract_anchored_segments, window=window), _SEGMENTS_SCHEMA
        )
        detected = workspace.spool(
            _group_spans_by_document(_find_duplicates_and_collisions(segments))
        )
        suspects = detected.filter(F.size("suspect") > 0).drop("repeated")
        suspect_texts = lookup(texts, suspects, list(ROW_KEY), "inner")
        suspect_windows = map_batches(
            suspect_texts,
            partial(_extract_suspect_windows, window=window),
            _SEGMENTS_SCHEMA,
        )
        verified = workspace.spool(
            _group_spans_by_document(_find_duplicates_and_collisions(suspect_windows))
        )
        by_document = (
            detected.unionByName(verified)
            .filter(F.size("repeated") > 0)
            .groupBy(*ROW_KEY)
        )
        duplicate_spans = spool(
            by_document.agg(F.flatten(F.collect_list("repeated")).alias("spans"))
        )

    @F.arrow_udf(_DEDUPLICATED_TEXT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = (
            _remove_spans(texts[rows], spans[rows], window)
            for rows in iter_text_slices(texts)
        )
        return pa.concat_arrays(list(chunks))

    def rewrite_text(joined: DataFrame, duplicates: Column) -> DataFrame:
        result = remove_spans_udf(sanitised_text(), duplicates["spans"])
        stats_columns = {
            name: result[name] for name in ("n_words", "n_removed", "removed") if counts
        }
        text = F.when(result["n_removed"] > 0, result["text"]).otherwise(F.col("text"))
        return joined.withColumns({"text": text, **stats_columns})

    return apply_document_facts(docs, duplicate_spans, rewrite_text)


def _find_duplicates_and_collisions(segments: DataFrame) -> DataFrame:
    """Return the segments that duplicate an earlier one or share a key with different content."""
    position_columns = [*ROW_KEY, "span"]
    by_key = Window.partitionBy("key").orderBy("content", *position_columns)
    full_frame = by_key.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matches_previous = {
        name: F.lag(name).over(by_key) == F.col(name)
        for name in ("content", *position_columns)
    }
    verdict = (
        F.when(F.col("verdict") != _OPEN, F.col("verdict"))
        .when(
            matches_previous["content"]
            & ~F.least(*(matches_previous[name] for name in position_columns)),
            _REPEATED,
        )
        .when(
            F.min("content").over(full_frame) < F.max("content").over(full_frame),
            _SUSPECT,
        )
    )
    return segments.select(*position_columns, verdict.alias("verdict")).filter(
        F.col("verdict").isNotNull()
    )


def _group_spans_by_document(segments: DataFrame) -> DataFrame:
    def collect_spans(verdict: int) -> Column:
        return F.collect_set(F.when(F.col("verdict") == verdict, F.col("span")))

    return segments.groupBy(*ROW_KEY).agg(
        collect_spans(_REPEATED).alias("repeated"),
        collect_spans(_SUSPECT).alias("suspect"),
    )


def _extract_anchored_segments(batches: Batches, window: int) -> Batches:
    key_cache = EmittedKeyCache()
    for batch in slice_batches(batches):
        words = split_words(Ragged.of_bytes(batch["text"]))
        windows = words.windows(window).values
        anchor_starts, anchor_lengths = (
            column[windows] for column in find_window_anchors(words.hashes, window)
        )
        run_starts = np.flatnonzero(
            differs_from_previous(anchor_starts, anchor_lengths)
        )
        starts = windows[run_starts]
        counts = np.diff(run_starts, append=len(windows))
        anchor_hashes = compute_top_symbols(
            words.hashes, anchor_starts[run_starts], anchor_lengths[run_starts]
        )
        content_hashes = compute_top_symbols(words.hashes, starts, counts + window - 1)
        yield _build_segment_rows(
            batch, words, starts, counts, anchor_hashes, content_hashes, key_cache
        )


def _extract_suspect_windows(batches: Batches, window: int) -> Batches:
    key_cache = EmittedKeyCache()
    for batch in slice_batches(batches):
        words = split_words(Ragged.of_bytes(batch["text"]))
        starts = np.flatnonzero(_build_span_mask(words, batch["suspect"], 0))
        # Rehashing the words gives a different parse, and therefore a second fingerprint.
        keys, content_hashes = (
            compute_top_symbols(word_hashes, starts, np.full(len(starts), window))
            for word_hashes in (words.hashes, splitmix64_mix(words.hashes))
        )
        yield _build_segment_rows(
            batch, words, starts, np.ones_like(starts), keys, content_hashes, key_cache
        )


def _build_segment_rows(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    counts: np.ndarray,
    keys: np.ndarray,
    content_hashes: np.ndarray,
    key_cache: EmittedKeyCache,
) -> pa.RecordBatch:
    """Resolve segments map-side where possible; merge adjacent resolved ones with equal verdicts."""
    text_indices = words.text_of(starts)
    doc_ids, versions = (batch[name].to_numpy()[text_indices] for name in ROW_KEY)
    starts = starts - words.bounds[text_indices]
    verdicts = np.zeros(len(keys), np.int8)

    _, group_ids, group_sizes = np.unique(keys, return_inverse=True, return_counts=True)
    candidates = np.flatnonzero(group_sizes[group_ids] > 1)
    sort_keys = [
        column[candidates]
        for column in (starts, versions, doc_ids, content_hashes, keys)
    ]
    candidates = candidates[np.lexsort(sort_keys)]
    is_new_key = differs_from_previous(keys[candidates])
    is_new_content = is_new_key | differs_from_previous(content_hashes[candidates])
    is_new_position = differs_from_previous(
        doc_ids[candidates], versions[candidates], starts[candidates]
    )
    is_mixed = (
        np.bincount(group_ids[candidates], is_new_content)[group_ids[candidates]] > 1
    )
    verdicts[candidates[is_new_content & is_mixed]] = _SUSPECT
    verdicts[candidates[~is_new_content]] = _REPEATED

    # Salt resolved rows to avoid skew. One row per mixed key keeps it, with a unique content hash.
    salts = splitmix64_mix(
        splitmix64_mix(doc_ids.view(np.uint64)) + starts.view(np.uint64)
    ).view(np.int64)
    keeps_key = np.ones(len(keys), bool)
    keeps_key[candidates[~is_new_key]] = False
    content_hashes = np.where(verdicts == _OPEN, content_hashes, salts)
    keyed_rows = np.flatnonzero(keeps_key)
    verdict_masks = key_cache.settle(
        keys[keyed_rows], content_hashes[keyed_rows], doc_ids[keyed_rows]
    )
    for verdict, mask in zip((_REPEATED, _SUSPECT), verdict_masks, strict=True):
        verdicts[keyed_rows[mask]], keeps_key[keyed_rows[mask]] = verdict, False
    keys = np.where(keeps_key, keys, salts)

    # Drop redundant rows that repeat the same content at the same position.
    rows = np.delete(
        np.arange(len(keys)), candidates[~is_new_content & ~is_new_position]
    )
    offsets = lengths_to_offsets(counts[rows])
    is_run_start = differs_from_previous(
        text_indices[rows], verdicts[rows], starts[rows] - offsets[:-1]
    )
    run_starts = np.flatnonzero(is_run_start | keeps_key[rows])
    rows = rows[run_starts]
    counts = np.diff(offsets[run_starts], append=offsets[-1])
    return pa.record_batch(
        {
            "key": keys[rows],
            "content": content_hashes[rows],
            "doc": doc_ids[rows],
            "version": versions[rows],
            "span": starts[rows] << _HALF_BITS | counts,
            "verdict": verdicts[rows],
        }
    )


def _build_span_mask(words: Words, spans: pa.Array, extra_words: int) -> np.ndarray:
    """Return a word mask of the window starts in each span, plus the next ``extra_words`` words."""
    spans = Ragged.of_lists(spans)
    starts = words.bounds[spans.owners] + (spans.values >> _HALF_BITS)
    ends = starts + (spans.values & (1 << _HALF_BITS) - 1) + extra_words
    size = len(words.hashes) + 1
    deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    return np.cumsum(deltas)[:-1] > 0


def _remove_spans(texts: pa.Array, spans: pa.Array, window: int) -> pa.Array:
    text_bytes = Ragged.of_bytes(texts)
    words = split_words(text_bytes)
    removed = np.flatnonzero(_build_span_mask(words, spans, window - 1))
    text_indices = words.text_of(removed)
    run_starts = np.flatnonzero(
        differs_from_previous(text_indices, removed - np.arange(len(removed)))
    )
    starts = removed[run_starts]
    text_indices = text_indices[run_starts]
    ends = starts + np.diff(run_starts, append=len(removed))

    # Also remove the whitespace after each range or, at the end of a text, the whitespace before it.
    at_start = starts == words.bounds[text_indices]
    at_end = ends == words.bounds[text_indices + 1]
    previous_ends = np.where(
        at_start, text_bytes.bounds[text_indices], words.ends[starts - 1]
    )
    byte_starts = np.where(at_end, previous_ends, words.starts[starts])
    byte_ends = np.where(
        at_end, text_bytes.bounds[text_indices + 1], np.append(words.starts, 0)[ends]
    )
    byte_ranges = Ragged(
        np.column_stack([byte_starts, byte_ends]),
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )
    deduplicated: list[bytes | None] = [None] * len(texts)
    for i in np.unique(text_indices):
        inner_offsets = byte_ranges.values[
            byte_ranges.bounds[i] : byte_ranges.bounds[i + 1]
        ].ravel()
        offsets = [text_bytes.bounds[i], *inner_offsets, text_bytes.bounds[i + 1]]
        deduplicated[i] = b"".join(
            text_bytes.values[start:end]
            for start, end in zip(offsets[::2], offsets[1::2])
        )

    word_offsets = words.bounds[text_indices]
    word_ranges = pa.StructArray.from_arrays(
        [starts - word_offsets, ends - word_offsets], ["start", "end"]
    )
    columns = {
        "text": pa.array(deduplicated, pa.string()),
        "n_words": words.counts,
        "n_removed": np.diff(np.searchsorted(removed, words.bounds)),
        "removed": Ragged(word_ranges, byte_ranges.bounds).as_lists(),
    }
    return pa.record_batch(columns).to_struct_array()
