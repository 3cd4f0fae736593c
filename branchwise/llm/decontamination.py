"""Detect benchmark contamination in a corpus, including items with changed numbers, names or units.

Items and documents are tokenized into templates and hash-joined on their window fingerprints. A
size-bounded Bloom filter of the benchmark windows removes nearly all corpus windows before the
shuffle. Aligned matching windows form a passage, whose slots are then checked for consistency:
values repeated in the item must still repeat, and distinct names must remain distinct.

Items that share a common window, such as an instruction line, are joined as a single *class*, so
the cost of that window is O(documents + items) rather than O(documents * items).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchwise.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    build_ranges,
    slice_batches,
)
from branchwise.llm.rows import ROW_KEY, select_keyed_texts, apply_document_facts
from branchwise.llm.templates import (
    LITERAL,
    NAME,
    PRONOUN,
    TokenizedTexts,
    tokenize_with_templates,
)
from branchwise.llm.words import Fingerprints
from branchwise.llm.workers import Batches, map_batches, sanitised_text
from branchwise.operators.joins import lookup
from branchwise.operators.roster import first_per_key
from branchwise.scratch import spool

# Maximum Bloom filter size in 64-bit words (32 MB). Reaching the cap only adds false positives.
MAX_FILTER_WORDS = 1 << 22
# Number of bytes that count as one word when deciding whether an item is short.
WORD_BYTES = 8

_WINDOW_KEY_COLUMNS = ["key", "is_template"]
_SLOTS_TYPE = "array<array<long>>"
_ITEM_WINDOWS_SCHEMA = (
    "item_id long, is_template boolean, is_short boolean, key long, mask long, width long, "
    f"item_place long, item_slots {_SLOTS_TYPE}, kinds array<byte>"
)
_DOC_WINDOWS_SCHEMA = f"doc long, version int, is_template boolean, key long, place long, slots {_SLOTS_TYPE}"
_MATCH_LIST_COLUMNS = (
    "item_ids",
    "reparameterised_ids",
    "renumbered_ids",
    "short_item_ids",
    "shared_classes",
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document to a benchmark item.

    A document must share ``window`` consecutive terms with the item, or all terms of a shorter
    item. A term is a word or a single Chinese or Japanese character. A window with different slot
    values matches only if at least ``min_literal_share`` of its terms are literal. Two kinds of
    match are reported but do not count as contamination: items with fewer than ``min_words`` terms,
    such as "yes", and windows shared by more than ``max_sharing`` items, unless one of those items
    has no rarer window.
    """

    window: int = 13
    min_words: int = 5
    min_literal_share: float = 0.5
    max_sharing: int = 8


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and sorted arrays of benchmark matches to each document.

    * ``item_ids``: items found in the document. Each class is represented by one of its items.
    * ``reparameterised_ids``: items found only with different but consistent slot values.
    * ``renumbered_ids``: items whose full template matches with consistent names, but where numbers
      or units that were equal in the item now differ.
    * ``short_item_ids``: matched short items, which do not count as contamination.
    * ``shared_classes``: ``class_id`` and ``n_items`` of common windows; see
      :func:`get_item_classes`.

    ``benchmark`` must have an integer ``item_id`` and ``text``. Items without terms never match.
    Items with a null id set the flag but are not listed. Every row of ``docs``, including
    duplicates, is retained and evaluated on its own full text, regardless of its id. Null and empty
    texts are never flagged, and an empty benchmark flags nothing. Existing columns with the same
    names as the added columns are overwritten.
    """

    def add_match_columns(df: DataFrame, result: Column) -> DataFrame:
        match_lists = {
            name: F.coalesce(result[name], F.array()) for name in _MATCH_LIST_COLUMNS
        }
        return df.withColumns(
            {"contaminated": result["contaminated"].eqNullSafe(True), **match_lists}
        )

    return apply_document_facts(
        docs, _find_contamination(docs, benchmark, matching), add_match_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, leaving all columns unchanged."""
    contaminated_keys = (
        _find_contamination(docs, benchmark, matching)
        .filter("contaminated")
        .select(*ROW_KEY)
    )
    return apply_document_facts(
        docs, contaminated_keys, lambda df, result: df.filter(result["doc"].isNull())
    )


def get_item_classes(
    benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``class_id`` and ``item_id`` for each member of a class sharing a common window."""
    common_windows = _build_windows_with_classes(benchmark, matching).filter(
        "is_common"
    )
    return common_windows.select("class_id", "item_id").distinct()


def _build_windows_with_classes(
    benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitised_text().alias("text")
    )
    windows = spool(
        map_batches(
            items,
            partial(_extract_item_windows, matching=matching),
            _ITEM_WINDOWS_SCHEMA,
        )
    )
    items_by_window = (
        windows.select(*_WINDOW_KEY_COLUMNS, "item_id")
        .distinct()
        .groupBy(*_WINDOW_KEY_COLUMNS)
    )
    classes = items_by_window.agg(
        F.count("*").alias("n_items"),
        F.bit_xor(F.xxhash64("item_id")).alias("class_id"),
    )
    is_common = F.col("n_items") > matching.max_sharing
    return lookup(windows, classes, _WINDOW_KEY_COLUMNS, "inner").withColumn(
        "is_common", is_common
    )


def _deduplicate_common_windows(
    benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return item windows with an ``is_evidence`` flag, keeping one row per common window."""
    by_item = Window.partitionBy("item_id", "is_template")
    is_evidence = ~F.col("is_common") | (
        F.col("n_items") == F.min("n_items").over(by_item)
    )
    windows = _build_windows_with_classes(benchmark, matching).withColumn(
        "is_evidence", is_evidence
    )
    sort_order = [F.desc("is_evidence"), F.asc_nulls_last("item_id"), "item_place"]
    common_windows = first_per_key(
        windows.filter("is_common"), _WINDOW_KEY_COLUMNS, sort_order
    )
    deduplicated = (
        windows.filter("NOT is_common").distinct().unionByName(common_windows)
    )
    return deduplicated.withColumn(
        "item_windows", F.count_if("is_evidence").over(by_item)
    )


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    item_windows = spool(_deduplicate_common_windows(benchmark, matching))
    num_windows, widths = item_windows.agg(F.count("*"), F.collect_set("width")).first()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, num_windows)
    )

    def extract_candidate_windows(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield from _extract_document_windows(batch, widths, bloom_filter.value)

    def collect_item_ids(*findings: str) -> Column:
        matched_id = F.when(F.col("finding").isin(*findings), F.col("item_id"))
        return F.sort_array(F.collect_set(matched_id))

    doc_windows = map_batches(
        select_keyed_texts(docs), extract_candidate_windows, _DOC_WINDOWS_SCHEMA
    )
    contaminating_findings = ("verbatim", "reparameterised", "renumbered")
    match_lists = (
        collect_item_ids(*contaminating_findings),
        F.array_except(
            collect_item_ids("reparameterised"), collect_item_ids("verbatim")
        ),
        F.array_except(
            collect_item_ids("renumbered"),
            collect_item_ids("verbatim", "reparameterised"),
        ),
        collect_item_ids("short"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("classes")))),
    )
    return spool(
        _align_passages(lookup(doc_windows, item_windows, _WINDOW_KEY_COLUMNS, "inner"))
        .groupBy(*ROW_KEY)
        .agg(
            F.count_if(F.col("finding").isin(*contaminating_findings)) > 0, *match_lists
        )
        .toDF(*ROW_KEY, "contaminated", *_MATCH_LIST_COLUMNS)
    )


def _align_passages(matches: DataFrame) -> DataFrame:
    """Group matches into passages by document, item and offset, and assign each a ``finding``."""
    substitutions = F.col("fills")
    finding = (
        F.when(~F.col("is_evidence"), None)
        .when(F.col("is_short"), "short")
        .when(F.col("has_verbatim_window"), "verbatim")
        .when(~_names_are_consistent(substitutions), None)
        .when(_amounts_are_consistent(substitutions), "reparameterised")
        .when(F.col("windows") >= F.col("item_windows"), "renumbered")
    )
    item_columns = ("item_id", "is_template", "is_short", "is_evidence", "item_windows")
    slot_pairs = F.arrays_zip("kinds", "item_slots", "slots")
    shared_class = F.when(F.col("is_common"), F.struct("class_id", "n_items"))
    return (
        matches.groupBy(*ROW_KEY, *item_columns, F.col("place") - F.col("item_place"))
        .agg(
            F.size(F.collect_set("item_place")).alias("windows"),
            F.bool_or(F.col("slots") == F.col("item_slots")).alias(
                "has_verbatim_window"
            ),
            F.array_distinct(F.flatten(F.collect_set(slot_pairs))).alias("fills"),
            F.collect_set(shared_class).alias("classes"),
        )
        .withColumn("finding", finding)
    )


def _names_are_consistent(substitutions: Column) -> Column:
    """Names that share a word may be one person, as "Ann" and the misread "Yesterday Ann" are."""

    def is_consistent(left: Column, right: Column) -> Column:
        item_names, doc_names = (
            (left[field], right[field]) for field in ("item_slots", "slots")
        )
        remains_distinct = F.arrays_overlap(*item_names) | ~F.equal_null(*doc_names)
        return F.when(
            F.equal_null(*item_names), F.arrays_overlap(*doc_names)
        ).otherwise(remains_distinct)

    names = F.filter(substitutions, lambda slot: slot["kinds"] == NAME)
    return F.forall(
        names, lambda left: F.forall(names, lambda right: is_consistent(left, right))
    )


def _amounts_are_consistent(substitutions: Column) -> Column:
    item_amounts = F.filter(substitutions, lambda slot: slot["kinds"] != NAME)[
        "item_slots"
    ]
    return F.size(F.array_distinct(item_amounts)) == F.size(item_amounts)


def _extract_item_windows(batches: Batches, matching: MatchConfig) -> Batches:
    min_words = min(matching.min_words, matching.window)
    for batch in slice_batches(batches):
        for is_template, tokenized in enumerate(tokenize_with_templates(batch["text"])):
            words = tokenized.words
            widths = np.minimum(words.counts, matching.window)
            start_ranges = build_ranges(
                words.bounds[:-1], (words.counts - widths + 1) * (widths > 0)
            )
            starts, item_indices, widths = (
                start_ranges.values,
                start_ranges.owners,
                widths[start_ranges.owners],
            )
            if is_template:
                literal_offsets = lengths_to_offsets(tokenized.kinds == LITERAL)
                literal_shares = (
                    literal_offsets[starts + widths] - literal_offsets[starts]
                ) / widths
                is_specific = (literal_shares >= matching.min_literal_share) & (
                    widths >= min_words
                )
                starts, item_indices, widths = (
                    column[is_specific] for column in (starts, item_indices, widths)
                )
            keys = Fingerprints(words.hashes).of(starts, widths)
            slots, kinds = _extract_slots(tokenized, starts, widths)
            byte_lengths = words.ends[starts + widths - 1] - words.starts[starts]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(item_indices),
                    "is_template": np.full(len(keys), is_template, bool),
                    "is_short": np.maximum(widths, byte_lengths // WORD_BYTES)
                    < min_words,
                    "key": keys,
                    "mask": _compute_bloom_mask(keys),
                    "width": widths,
                    "item_place": (starts - words.bounds[item_indices]) * is_template,
                    "item_slots": slots,
                    "kinds": kinds,
                }
            )


def _extract_document_windows(
    batch: pa.RecordBatch, widths: list[int], bloom_filter: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for is_template, tokenized in enumerate(tokenize_with_templates(batch["text"])):
        words = tokenized.words
        fingerprints = Fingerprints(tokenized.words.hashes)
        for width in widths:
            starts = words.windows(width).values
            keys = fingerprints.of(starts, width)
            bits = bloom_filter[keys & (len(bloom_filter) - 1)]
            candidates = np.flatnonzero(bits != 0)
            candidates = candidates[
                _compute_bloom_mask(keys[candidates]) & ~bits[candidates] == 0
            ]
            if not is_template:
                # Literal windows have no slots to align, so keep the first occurrence per document.
                doc_key_pairs = np.column_stack(
                    [words.text_of(starts[candidates]), keys[candidates]]
                )
                candidates = candidates[
                    np.unique(doc_key_pairs, axis=0, return_index=True)[1]
                ]
            starts, doc_indices = starts[candidates], words.text_of(starts[candidates])
            yield pa.record_batch(
                {
                    **{name: batch[name].take(doc_indices) for name in ROW_KEY},
                    "is_template": np.full(len(candidates), is_template, bool),
                    "key": keys[candidates],
                    "place": (starts - words.bounds[doc_indices]) * is_template,
                    "slots": _extract_slots(tokenized, starts, width)[0],
                }
            )


def _extract_slots(
    tokenized: TokenizedTexts, starts: np.ndarray, widths: np.ndarray | int
) -> tuple[pa.Array, pa.Array]:
    """Return each window's slot values and kinds. Pronouns depend on names, so are excluded."""
    slot_positions = np.flatnonzero(tokenized.kinds > PRONOUN)
    slot_starts, slot_ends = np.searchsorted(slot_positions, [starts, starts + widths])
    indices, offsets = build_ranges(slot_starts, slot_ends - slot_starts)
    values = tokenized.values.take(slot_positions[indices])
    kinds = tokenized.kinds[slot_positions[indices]]
    return (
        Ragged(values, offsets).as_lists(),
        Ragged(kinds.view(np.int8), offsets).as_lists(),
    )


def _compute_bloom_mask(keys: np.ndarray) -> np.ndarray:
    """Set four mask bits from each key's high bits. The low bits select the filter word."""
    return np.bitwise_or.reduce(
        [1 << (keys >> shift & 63) for shift in (40, 46, 52, 58)]
    )


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    bloom_filter = np.zeros(
        min(1 << (4 * num_windows).bit_length(), MAX_FILTER_WORDS), np.int64
    )
    word_index = F.col("key").bitwiseAND(len(bloom_filter) - 1).alias("word")
    word_masks = (
        windows.groupBy(word_index).agg(F.bit_or("mask").alias("bits")).toArrow()
    )
    bloom_filter[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bloom_filter
