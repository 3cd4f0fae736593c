"""Queries that run each operator with production parameters on the full tables of a data directory.

Results contain sizes and digests instead of texts and token ids, so runs are cheap to compare.
"""

import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm import bpe
from branchwise.llm.arrays import Ragged
from branchwise.llm.decontamination import flag_contaminated
from branchwise.llm.jaccard import compute_jaccard_classes
from branchwise.llm.lexical_search import search
from branchwise.llm.licenses import scan_licenses
from branchwise.llm.neighbours import nearest_neighbours
from branchwise.llm.quality import QualityModel, fit_quality_model
from branchwise.llm.rank_bpe import RankTokenizer
from branchwise.llm.sharding import assign_shards, get_shard_id
from branchwise.llm.substrings import remove_repeats
from branchwise.llm.token_counts import count_tokens
from branchwise.llm.token_files import read_token_files, write_token_files
from branchwise.llm.workers import sanitised_text
from branchwise.scratch import new_scratch_path
from branchwise.sources import files

TOKEN_LIMIT = 512
MIN_QUALITY = 0.3
FOLDS = 5
END_ID = 0
SHARDS = 40
ROW_OVERHEAD_BYTES = 16
QUERY_STRIDE = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.octet_length(sanitised_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return compute_jaccard_classes(read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Flag the fold of ids held out of training to measure accuracy. Null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.withColumn("score", train_quality_model(docs, data_dir).chance(spark))
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document declares and how restrictive they are."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum.

    Without ``output_dir``, files go to the shared scratch directory and are deleted when the
    application exits.
    """
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), token_dir, END_ID)
    if not output_dir:
        files.delete_on_exit(spark, token_dir)

    @F.arrow_udf("long")
    def compute_crc32(ids: pa.Array) -> pa.Array:
        return pa.array(map(zlib.crc32, _to_little_endian(ids).rows()), pa.int64())

    return read_token_files(spark, token_dir).select(
        "doc_id", "start", _n_tokens(), compute_crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report which item matched."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs.select("doc_id", "text"), benchmark).drop("text")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added."""
    content = sanitised_text().cast("binary")
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(doc_sizes, SHARDS).withColumn(
        "grown_shard", get_shard_id("doc_id", SHARDS + 1)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier passage, and hash the retained text."""
    single_spaced = F.trim(
        F.regexp_replace(sanitised_text(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return bpe.decode(bpe.encode(read_table(spark, data_dir, "documents"))).select(
        "doc_id",
        _n_tokens(),
        _ids_sha256(),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours, among all embeddings, of ids divisible by ``QUERY_STRIDE``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top documents for each benchmark item, ranked by lexical similarity."""
    return search(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def rank_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes, using multilingual ranks."""
    tokenizer = RankTokenizer.load(spark)
    return tokenizer.decode(
        tokenizer.encode(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        _n_tokens(),
        _ids_sha256(),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _n_tokens() -> Column:
    return F.size("ids").cast("long").alias("n_tokens")


def _ids_sha256() -> Column:
    @F.arrow_udf("string")
    def compute_sha256(ids: pa.Array) -> pa.Array:
        rows = _to_little_endian(ids).rows()
        return pa.array([hashlib.sha256(row).hexdigest() for row in rows], pa.string())

    return compute_sha256("ids").alias("ids_sha256")


def _to_little_endian(ids: pa.Array) -> Ragged:
    values, offsets = Ragged.of_lists(ids)
    return Ragged(values.astype("<u4"), offsets)
