"""Exact top-k lexical search using BM25 in integer arithmetic.

A document is a vector of *impacts* (per-term score contributions), and a query is a vector of term
counts. Queries are broadcast in size-bounded blocks. For each block, one scan counts the block's
terms in every document, and Spark aggregates those counts into corpus statistics. Each task then
converts its counts to impact vectors and searches them by norm bucket.

The partitions of a large corpus are searched in a few *waves* of increasing size. A query's
``k``-th best score from earlier waves is its score threshold in every task of the next wave. Those
tasks can prune from their first bucket, and return about ``WAVE_GROWTH * k`` matches in total
instead of ``k`` each.

Only counts and each task's top matches are shuffled, never texts or postings, so neither a common
term nor a large group of duplicates creates a hot key.
"""

import math
import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise.llm.arrays import Ragged, lengths_to_offsets, slice_batches
from branchwise.llm.norm_buckets import Sparse, TopProducts
from branchwise.llm.words import classify_bytes
from branchwise.llm.workers import (
    Batches,
    select_id_and_text,
    map_batches,
    sanitised_text,
)
from branchwise.operators.joins import lookup
from branchwise.operators.ordered import with_running_aggregates
from branchwise.scratch import Workspace, spool

# Number of impact values per chunk. A task sorts one chunk's vectors by norm at a time.
CHUNK_VALUES = 1 << 21
# Factor by which the number of searched partitions grows with each wave.
WAVE_GROWTH = 16

# Bytes per retained match that a query adds to its block's size, in addition to its text.
_MATCH_BYTES = 8
_MATCHES_SCHEMA = "query long, doc_id long, score long"
# Byte translation table that lowercases A-Z and maps non-alphanumeric ASCII to 0, a term separator.
_TERM_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters + string.digits else 0
    for byte in range(256)
).lower()


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, with ``k1`` in tenths and ``b`` in percent so that scores are integers."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    bm25: Bm25 = Bm25(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` documents.

    ``queries`` must have ``item_id`` and ``text``. Terms are runs of ASCII letters, digits and
    non-ASCII characters in the full text, with A-Z lowercased. Given ``N`` documents with ``L``
    terms in total, a term with document frequency ``df`` has weight
    ``w = 1000 ln((2 N + 2) / (2 df + 1))``. For a document of ``n`` terms with term frequency
    ``tf``, each occurrence in the query adds ``w`` times
    ``10**9 tf / (1000 tf + k1 (100 - b + b n N / L))`` to the score. The weight and both quotients
    are rounded down. Only positive scores are returned, and ties are broken by the smaller id.

    Null and empty texts have no terms, so they never match and do not count towards ``N``.
    Documents with a null id are ignored. Every other row, including duplicates, is a separate
    document or query, and other columns are ignored. If either input is empty, so is the result.
    The corpus is scanned once per ``block_bytes`` of queries; this does not affect the result.
    """
    if k < 1:
        raise ValueError(f"a search needs at least one match per query, not {k}")
    spark = docs.sparkSession
    texts = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    with Workspace(spark) as work:
        indexed_queries = work.spool(_assign_query_blocks(queries, k, block_bytes))
        block_results = [_select_top_k(_create_empty_matches(spark), k)]
        for (block_id,) in indexed_queries.select("block").distinct().collect():
            block = (
                indexed_queries.filter(F.col("block") == block_id)
                .select("query", "text")
                .toArrow()
            )
            with Workspace(spark) as block_work:
                matches = _matches(texts, QueryBlock.of(block), k, bm25, block_work)
                block_results.append(work.spool(matches))
        results = lookup(
            reduce(DataFrame.unionByName, block_results),
            indexed_queries,
            ["query"],
            "inner",
        )
        return spool(results.select("item_id", "rank", "doc_id", "score"))


def extract_terms(texts: pa.Array) -> Ragged:
    """Tokenize each text into terms, stored in a single Arrow binary array."""
    text_bytes = Ragged.of_bytes(texts)
    normalised = classify_bytes(text_bytes.values, _TERM_BYTE_TABLE)
    in_term = normalised != 0
    is_boundary = np.ones(len(normalised) + 1, bool)
    is_boundary[1:-1] = in_term[1:] != in_term[:-1]
    is_boundary[text_bytes.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    term_runs = np.flatnonzero(in_term[boundaries[:-1]])
    terms = Ragged(
        normalised[in_term],
        lengths_to_offsets(boundaries[term_runs + 1] - boundaries[term_runs]),
    )
    return Ragged(
        terms.as_binary(), np.searchsorted(boundaries[term_runs], text_bytes.bounds)
    )


@dataclass(frozen=True)
class QueryBlock:
    """A block of queries, stored as term-count vectors over the vocabulary ``terms``."""

    numbers: np.ndarray
    terms: pa.Array
    vectors: Sparse

    @classmethod
    def of(cls, queries: pa.Table) -> "QueryBlock":
        tokens = extract_terms(queries["text"].combine_chunks())
        terms = tokens.values.unique()
        return cls(
            queries["query"].to_numpy(), terms, _count_term_frequencies(tokens, terms)
        )

    def floors(self, kth_matches: pa.Table) -> np.ndarray:
        """Return each query's k-th best ``score``, or 1 if it has fewer than k matches."""
        indices = pc.index_in(self.numbers, kth_matches["query"].combine_chunks())
        return kth_matches["score"].take(indices).fill_null(1).to_numpy()

    def noted_in(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Return the length and query-term ``counts`` of each document with at least one term."""
        tokens = extract_terms(docs["text"])
        terms, counts, offsets = _count_term_frequencies(tokens, self.terms)
        doc_stats = {
            "doc_id": docs["doc_id"],
            "length": tokens.lengths,
            "terms": Ragged(terms.astype(np.int32), offsets).as_lists(),
            "counts": Ragged(counts.astype(np.int32), offsets).as_lists(),
        }
        return pa.record_batch(doc_stats).filter(tokens.lengths > 0)


@dataclass(frozen=True)
class Scorer:
    """BM25 scorer holding corpus statistics and IDF weights for a query block's terms."""

    bm25: Bm25
    documents: int
    total_length: int
    weights: np.ndarray

    @classmethod
    def of(cls, doc_stats: DataFrame, terms: int, bm25: Bm25) -> "Scorer":
        num_docs, total_length = doc_stats.agg(F.count("*"), F.sum("length")).first()
        doc_freqs = (
            doc_stats.select(F.explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        weights = np.zeros(terms, np.int64)
        weights[doc_freqs["term"].to_numpy()] = [
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))
            for doc_freq in doc_freqs["count"].to_pylist()
        ]
        return cls(bm25, num_docs, total_length, weights)

    def impacts(self, doc_stats: pa.RecordBatch) -> Sparse:
        terms = Ragged.of_lists(doc_stats["terms"])
        counts = Ragged.of_lists(doc_stats["counts"]).values.astype(np.int64)
        k1, b = self.bm25.k1_tenths, self.bm25.b_percent
        # Use Python integers because this product can overflow 64 bits on a large corpus.
        lengths = doc_stats["length"].to_numpy().astype(object)
        length_norms = (
            100 - b + lengths * (b * self.documents) // self.total_length
        ).astype(np.int64)
        saturated_tf = (
            10**9
            * counts
            // (1000 * counts + k1 * np.repeat(length_norms, terms.lengths))
        )
        return Sparse(
            terms.values, self.weights[terms.values] * saturated_tf, terms.bounds
        )


def _assign_query_blocks(queries: DataFrame, k: int, block_bytes: int) -> DataFrame:
    """Assign each query an id and a ``block``.

    A block can exceed ``block_bytes``, but only by less than the size of its last query.
    """
    query_bytes = F.octet_length("text").cast("long") + k * _MATCH_BYTES
    indexed_queries = queries.select(
        "item_id",
        sanitised_text().alias("text"),
        F.monotonically_increasing_id().alias("query"),
    )
    with_offsets = with_running_aggregates(
        indexed_queries.withColumn("size", query_bytes), [], ["query"], {"end": "size"}
    )
    return with_offsets.withColumn("block", F.expr(f"(end - size) div {block_bytes:d}"))


def _matches(
    texts: DataFrame, block: QueryBlock, k: int, bm25: Bm25, work: Workspace
) -> DataFrame:
    """Return the top ``k`` documents and their ``rank`` for each query in the block."""
    spark = texts.sparkSession
    broadcast_block = spark.sparkContext.broadcast(block)
    schema = "doc_id long, length long, terms array<int>, counts array<int>"
    term_counts = map_batches(
        texts,
        lambda batches: map(broadcast_block.value.noted_in, slice_batches(batches)),
        schema,
    )
    doc_stats = work.spool(
        term_counts.withColumn("wave", _get_partition_wave()), by="wave"
    )
    scorer = spark.sparkContext.broadcast(Scorer.of(doc_stats, len(block.terms), bm25))

    def search_partition(batches: Batches, min_scores: np.ndarray) -> Batches:
        top_k = TopProducts(
            broadcast_block.value.vectors,
            len(broadcast_block.value.terms),
            k,
            min_scores,
        )
        for chunk in _coalesce_batches(batches):
            top_k.offer(chunk["doc_id"].to_numpy(), scorer.value.impacts(chunk))
        query_indices, doc_ids, scores = top_k.best()
        query_ids = broadcast_block.value.numbers[query_indices]
        yield pa.record_batch({"query": query_ids, "doc_id": doc_ids, "score": scores})

    def search_wave(wave: int, min_scores: np.ndarray) -> DataFrame:
        wave_docs = doc_stats.filter(F.col("wave") == wave)
        return map_batches(
            wave_docs, partial(search_partition, min_scores=min_scores), _MATCHES_SCHEMA
        )

    top_matches, min_scores = _create_empty_matches(spark), np.ones(
        len(block.numbers), np.int64
    )
    for wave in range(doc_stats.agg(F.max("wave")).first()[0] or 0, 0, -1):
        ranked = work.spool(
            _select_top_k(top_matches.unionByName(search_wave(wave, min_scores)), k)
        )
        top_matches, min_scores = ranked.drop("rank"), block.floors(
            ranked.filter(F.col("rank") == k).toArrow()
        )
    return _select_top_k(top_matches.unionByName(search_wave(0, min_scores)), k)


def _get_partition_wave() -> Column:
    """Return how many times ``WAVE_GROWTH`` divides the 1-based partition number.

    Higher waves are searched first.
    """
    partition_number = F.spark_partition_id() + 1
    powers = range(1, math.ceil(math.log(1 << 31, WAVE_GROWTH)))
    return sum(
        (partition_number % WAVE_GROWTH**power == 0).cast("int") for power in powers
    )


def _create_empty_matches(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], _MATCHES_SCHEMA).limit(0)


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _count_term_frequencies(tokens: Ragged, terms: pa.Array) -> Sparse:
    """Count the occurrences of each of the ``terms`` in each text."""
    term_ids = pc.index_in(tokens.values, terms).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(term_ids >= 0)
    vocab_size = max(len(terms), 1)
    cells, counts = np.unique(
        tokens.owners[matched_indices] * vocab_size + term_ids[matched_indices],
        return_counts=True,
    )
    offsets = np.searchsorted(cells, np.arange(len(tokens.bounds)) * vocab_size)
    return Sparse(cells % vocab_size, counts, offsets)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    buffer, buffer_size = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffer_size += len(batch) + len(batch["terms"].flatten())
        if buffer_size >= CHUNK_VALUES:
            yield pa.concat_batches(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
