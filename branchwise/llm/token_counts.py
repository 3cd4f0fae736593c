"""Exact token counts using a two-tier lookup that never shuffles pre-tokens.

Tier one is a compact hash table of token counts for frequent pre-tokens, built once and broadcast.
Tier two is each worker's cache of encoded pre-tokens, which falls back to the tokenizer library on
a miss. The tiers affect only performance, never the counts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.llm.arrays import (
    ByteReader,
    Ragged,
    lengths_to_offsets,
    splitmix64_mix,
    slice_batches,
    iter_text_slices,
)
from branchwise.llm.vocabulary import Encoder, Vocabulary
from branchwise.llm.workers import Batches, map_batches, sanitised_text

# A key packs the pre-token's bytes and length into two 64-bit words, ruling out false positives.
KEY_BYTES = 15
# The lookup table is built from equal-sized samples of up to this many partitions.
SAMPLE_PARTITIONS = 8

_FREQUENCY_SCHEMA = pa.schema({"part": pa.large_binary(), "uses": pa.int64()})


def count_tokens(
    docs: DataFrame,
    tokenizer: str | None = None,
    table_entries: int = 1 << 18,
    sample_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, excluding added special tokens.

    The lookup table holds the ``table_entries`` most frequent pre-tokens in about ``sample_bytes``
    of text, using at most 136 bytes each. Tokenizers other than byte-level BPE encode whole texts.
    Every row is kept and counted independently of its id; null and empty texts count as 0. Other
    columns are preserved, but an existing ``n_tokens`` is overwritten. Empty input gives empty
    output.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer)
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        _build_length_table(docs, vocabulary, table_entries, sample_bytes)
    )

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        chunks = (Ragged.of_bytes(texts[rows]) for rows in iter_text_slices(texts))
        counts = [
            _count_text_tokens(chunk, broadcast_table.value, vocabulary.encoder())
            for chunk in chunks
        ]
        return pa.array(np.concatenate(counts))

    return docs.withColumn("n_tokens", count_tokens_udf(sanitised_text()))


class LengthTable:
    """Single-probe hash table of short pre-tokens' token counts. Collisions keep the first entry."""

    def __init__(self, pre_tokens: Ragged, counts: np.ndarray) -> None:
        self._size = 1 << (4 * max(len(counts), 1) - 1).bit_length()
        heads, tails, slots = self._keys(pre_tokens)
        slots, first_indices = np.unique(slots, return_index=True)
        self._heads, self._tails = np.zeros((2, self._size), np.uint64)
        self._counts = np.zeros(self._size, np.uint8)
        self._heads[slots], self._tails[slots] = (
            heads[first_indices],
            tails[first_indices],
        )
        self._counts[slots] = counts[first_indices]

    def get(self, pre_tokens: Ragged) -> np.ndarray:
        """Return the token count of each pre-token, or 0 on a miss."""
        heads, tails, slots = self._keys(pre_tokens)
        is_hit = (self._heads[slots] == heads) & (self._tails[slots] == tails)
        return (self._counts[slots] * is_hit).astype(np.int64)

    def _keys(self, pre_tokens: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        reader = ByteReader(pre_tokens.values)
        starts = pre_tokens.bounds[:-1]
        lengths = np.minimum(pre_tokens.lengths, KEY_BYTES + 1)
        heads = reader.read(starts, lengths)
        tails = reader.read(starts + 8, lengths - 8) << 8 | lengths.astype(np.uint64)
        return (
            heads,
            tails,
            splitmix64_mix(heads ^ splitmix64_mix(tails)).view(np.int64)
            & (self._size - 1),
        )


def _count_text_tokens(
    texts: Ragged, table: LengthTable, encoder: Encoder
) -> np.ndarray:
    pre_tokens = encoder.pre_tokens(texts)
    counts = table.get(pre_tokens)
    misses = np.flatnonzero(counts == 0)
    counts[misses] = encoder.encode_parts(pre_tokens.as_binary().take(misses)).lengths
    return np.diff(
        lengths_to_offsets(counts)[np.searchsorted(pre_tokens.bounds, texts.bounds)]
    )


def _build_length_table(
    docs: DataFrame, vocabulary: Vocabulary, max_entries: int, sample_bytes: int
) -> LengthTable:
    """Build the lookup table from the most frequent pre-tokens in a sample of ``docs``.

    Each partition counts its sample locally and returns its top entries as one row. Spark stops
    scanning partitions once it has enough rows, so the cost does not grow with the corpus size.
    """

    def count_frequencies(batches: Batches) -> Batches:
        frequencies = []
        remaining_bytes = max(sample_bytes // SAMPLE_PARTITIONS, 1)
        # Consume the whole partition; otherwise the worker and its cache would not be reused.
        for batch in slice_batches(batches):
            if remaining_bytes > 0:
                pre_tokens = vocabulary.encoder().pre_tokens(
                    Ragged.of_bytes(batch["text"])
                )
                value_counts = (
                    pre_tokens.as_binary()
                    .filter(pre_tokens.lengths <= KEY_BYTES)
                    .value_counts()
                )
                frequencies.append(
                    pa.record_batch(value_counts.flatten(), _FREQUENCY_SCHEMA)
                )
                remaining_bytes -= len(pre_tokens.values)
        if frequencies:
            serialized = (
                _select_most_frequent(frequencies, max_entries).serialize().to_pybytes()
            )
            yield pa.record_batch({"tally": [serialized]})

    partition_counts = map_batches(
        docs.select(sanitised_text().alias("text")), count_frequencies, "tally binary"
    )
    sample = [
        pa.ipc.read_record_batch(row[0], _FREQUENCY_SCHEMA)
        for row in partition_counts.take(SAMPLE_PARTITIONS)
    ]
    top_pre_tokens = _select_most_frequent(sample, max_entries)["part"]
    lengths = vocabulary.encoder().encode_parts(top_pre_tokens).lengths
    return LengthTable(Ragged.of_bytes(top_pre_tokens), lengths)


def _select_most_frequent(
    frequencies: list[pa.RecordBatch], max_entries: int
) -> pa.RecordBatch:
    by_pre_token = pa.Table.from_batches(frequencies, _FREQUENCY_SCHEMA).group_by(
        "part", use_threads=False
    )
    top = by_pre_token.aggregate([("uses", "sum")]).sort_by(
        [("uses_sum", "descending")]
    )[:max_entries]
    return pa.record_batch(
        [top[name].combine_chunks() for name in ("part", "uses_sum")], _FREQUENCY_SCHEMA
    )
