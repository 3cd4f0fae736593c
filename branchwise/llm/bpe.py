"""Byte-level BPE encoding by tree concatenation, and decoding.

A long text is split into fixed-size chunks (leaves), ignoring word boundaries. The leaves are
shuffled and encoded in parallel, then their token ids are merged pairwise up a binary tree. Each
merge re-encodes a window around the boundary, doubling it until both ends match the original ids.

The result is exact. A pre-token boundary depends only on a few nearby characters, and within a
pre-token, a sequence of ids is the BPE encoding if and only if each adjacent pair is. Two encodings
can therefore be spliced at a shared run of tokens that is unaffected by either one's boundary.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    slice_batches,
    iter_text_slices,
)
from branchwise.llm.vocabulary import ByteLevelEncoder, Vocabulary
from branchwise.llm.workers import Batches, select_id_and_text, map_batches

# The pre-tokenizer regex needs at most six characters of context, of up to four bytes each.
PATTERN_CONTEXT_SIZE = 24


def encode(
    docs: DataFrame, tokenizer: str | None = None, leaf_chars: int = 16_384
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, matching the tokenizers library on full text.

    No special tokens are added, but any that appear in the text are encoded as their ids. A text of
    up to ``leaf_chars`` bytes is a single leaf and needs no shuffle. Null or empty text yields an
    empty array. Duplicate rows and rows with a null or duplicate ``doc_id`` are all preserved.
    Other columns are ignored, and empty input returns no rows.
    """
    vocabulary = _load_byte_level_vocabulary(docs, tokenizer)

    def encode_short_texts(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            ids = vocabulary.encoder().encode(Ragged.of_bytes(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids.as_lists()})

    df = select_id_and_text(docs)
    is_long = F.octet_length("text") > leaf_chars
    short_df = map_batches(
        df.filter(~is_long), encode_short_texts, "doc_id long, ids array<int>"
    )
    return short_df.unionByName(
        _encode_trees(df.filter(is_long), vocabulary, leaf_chars)
    )


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, including special tokens.

    Null or empty ``ids`` yield an empty string, unknown ids are skipped, and invalid UTF-8 becomes
    U+FFFD. All rows and columns are preserved, except that an existing ``text`` is overwritten.
    """
    vocabulary = _load_byte_level_vocabulary(encoded, tokenizer)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        texts = vocabulary.encoder().decode(Ragged.of_lists(ids)).rows()
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts], pa.string()
        )

    return encoded.withColumn("text", decode_ids("ids"))


def merge_encodings(
    leaves: Sequence[np.ndarray], encoder: ByteLevelEncoder
) -> np.ndarray:
    """Recursively merge the encodings of consecutive chunks into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    mid = len(leaves) // 2
    left = merge_encodings(leaves[:mid], encoder)
    right = merge_encodings(leaves[mid:], encoder)
    return _reencode_boundary(np.concatenate([left, right]), len(left), encoder)


def _reencode_boundary(
    ids: np.ndarray, boundary: int, encoder: ByteLevelEncoder
) -> np.ndarray:
    # Each token is at least one byte, so this many cover the regex context and any special token.
    margin = PATTERN_CONTEXT_SIZE + max(map(len, encoder.specials.values()), default=0)
    radius = 2 * margin
    while True:
        start = max(boundary - radius, 0)
        end = min(boundary + radius, len(ids))
        while start > 0 and encoder.inside_character[ids[start]]:
            start -= 1
        while end < len(ids) and encoder.inside_character[ids[end]]:
            end += 1
        old_ids = ids[start:end]
        new_ids = encoder.encode(
            encoder.decode(Ragged(old_ids, lengths_to_offsets([len(old_ids)])))
        ).values
        left_matches = start == 0 or np.array_equal(new_ids[:margin], old_ids[:margin])
        right_matches = end == len(ids) or np.array_equal(
            new_ids[-margin:], old_ids[-margin:]
        )
        if left_matches and right_matches:
            return np.concatenate([ids[:start], new_ids, ids[end:]])
        radius *= 2


def _encode_trees(df: DataFrame, vocabulary: Vocabulary, leaf_chars: int) -> DataFrame:
    @F.arrow_udf("binary")
    def encode_leaves(leaves: pa.Array) -> pa.Array:
        encoder = vocabulary.encoder()
        batches = (
            encoder.encode(Ragged.of_bytes(leaves[rows]))
            for rows in iter_text_slices(leaves)
        )
        return pa.array(
            [ids.tobytes() for batch in batches for ids in batch.rows()], pa.binary()
        )

    @F.arrow_udf("array<int>")
    def merge_leaves(trees: pa.Array) -> pa.Array:
        unpacked = (
            [np.frombuffer(leaf, np.int32) for leaf in tree]
            for tree in trees.to_pylist()
        )
        ids = [merge_encodings(leaves, vocabulary.encoder()) for leaves in unpacked]
        return pa.array(ids, pa.list_(pa.int32()))

    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{leaf_chars}}}+"), 0)
    # The groupBy counts duplicate rows, and its shuffle also distributes leaves across partitions.
    leaves_df = (
        df.withColumn("digest", F.xxhash64("text"))
        .select("doc_id", "digest", F.posexplode(chunks).alias("place", "leaf"))
        .groupBy("doc_id", "digest", "place", "leaf")
        .agg(F.count("*").alias("copies"))
        .withColumn("leaf", F.struct("place", encode_leaves("leaf").alias("ids")))
    )
    trees_df = leaves_df.groupBy("doc_id", "digest", "copies").agg(
        F.sort_array(F.collect_list("leaf")).alias("leaves")
    )
    return (
        trees_df.withColumn("ids", merge_leaves("leaves.ids"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", "ids")
    )


def _load_byte_level_vocabulary(df: DataFrame, tokenizer: str | None) -> Vocabulary:
    vocabulary = Vocabulary(df.sparkSession, tokenizer)
    if not isinstance(vocabulary.encoder(), ByteLevelEncoder):
        raise ValueError(
            f"{tokenizer} is not a byte-level BPE tokenizer that keeps text unchanged"
        )
    return vocabulary
