"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve their input columns, regardless of their names. Every stage processes texts without
truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm import bpe
from branchwise.llm.decontamination import drop_contaminated
from branchwise.llm.jaccard import drop_near_duplicates
from branchwise.llm.queries import MIN_QUALITY, train_quality_model, read_table
from branchwise.llm.substrings import remove_repeats
from branchwise.scratch import Workspace, spool


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Keep all rows if no documents are labelled.

    Every row, including duplicates, is scored on its full text. Null and empty texts score the same.
    """
    return docs.filter(train_quality_model(docs, sf_dir).chance(spark) >= MIN_QUALITY)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per group and rows with a null id.

    Null and empty texts count as duplicates of each other. Duplicate rows or ids are reduced to one
    row, and long texts are compared on all their n-grams.
    """
    return drop_near_duplicates(docs)


def dedup_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen substrings. Every row is kept, even if its text becomes empty.

    A null text stays null. Duplicate rows get the same result, and repeats within a long text are
    also removed. If present, ``n_chars`` is updated to the new length.
    """
    deduplicated = remove_repeats(docs, counts=False)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item, either verbatim or with substituted values.

    Every row, including duplicates, is checked on its full text. Null and empty texts are kept, as
    are texts that match only a very short item or an instruction shared by many items.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``ids`` and ``n_tokens``.

    Null and empty texts produce no token ids. Duplicate rows each get their own result, and long
    texts are encoded in chunks that are then concatenated.
    """
    return bpe.encode(docs).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", dedup_documents),
    ("substring_dedup", dedup_substrings),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared Parquet storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.spool(stage(spark, docs, sf_dir))
        return spool(final_stage(spark, docs, sf_dir))
