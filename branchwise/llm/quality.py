"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al., 2013) uses per-feature learning rates and keeps the
weights of rare features at exactly zero. A bounded sample of labelled documents is hash-partitioned
into shards, each shard is trained in a separate task, and Spark averages their weights. Scoring is
one sparse dot product per document, with no shuffle.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.arrays import Ragged, differs_from_previous, iter_text_slices
from branchwise.llm.words import (
    Fingerprints,
    build_class_table,
    classify_bytes,
    split_words,
)
from branchwise.llm.workers import select_id_and_text, prepare_session, sanitised_text

# Runs of punctuation and of newlines count as words: they separate boilerplate and spam from prose.
_WORD_CLASSES = build_class_table(b" \t\v\f\r", b"\n", string.punctuation.encode())
# Feature 0 is the intercept. Feature 1 occurs once per text, so it is large in short texts after
# normalisation.
_INTERCEPT, _BREVITY = 0, 1
# Replaces a word that repeats the previous one, so that repetition is learnt across all words.
_REPEAT_MARKER = np.uint64(1)


@dataclass(frozen=True)
class HashedNgrams:
    """L2-normalised word n-gram counts over a whole text, with features hashed to ``bits`` bits."""

    bits: int = 20
    longest: int = 2

    def of(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return each text's sparse vector as feature indices and values."""
        content = Ragged.of_bytes(texts)
        words = split_words(content, classify_bytes(content.values, _WORD_CLASSES))
        is_run_start = differs_from_previous(
            words.hashes, Ragged(words.hashes, words.bounds).owners
        )
        fingerprints = Fingerprints(
            np.where(is_run_start, words.hashes, _REPEAT_MARKER)
        )
        mask = (1 << self.bits) - 1
        row_prefixes = np.arange(len(texts) + 1) << self.bits
        flat_idx = [row_prefixes[:-1] | _INTERCEPT, row_prefixes[:-1] | _BREVITY]
        for width in range(1, self.longest + 1):
            ngrams = words.windows(width)
            features = np.maximum(
                fingerprints.of(ngrams.values, width) & mask, _BREVITY + 1
            )
            flat_idx.append(ngrams.owners << self.bits | features)
        flat_idx, counts = np.unique(np.concatenate(flat_idx), return_counts=True)
        row_idx = flat_idx >> self.bits
        offsets = np.searchsorted(flat_idx, row_prefixes)
        values = counts / np.sqrt(np.bincount(row_idx, np.square(counts)))[row_idx]
        values[offsets[:-1]] = 1
        return Ragged(flat_idx & mask, offsets), values


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser, with the paper's hyperparameters and ``epochs`` passes per shard."""

    alpha: float = 3.0
    beta: float = 0.2
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 5

    def train(
        self, examples: list[tuple[np.ndarray, np.ndarray, int]], dimension: int
    ) -> np.ndarray:
        """Train online on ``(features, values, label)`` examples in order; return the weights."""
        z, sq_grad_sums = np.zeros((2, dimension))
        for features, values, label in examples * self.epochs:
            old_sums = sq_grad_sums[features]
            weights = self._leader(z[features], old_sums)
            gradient = (_logistic(weights @ values) - label) * values
            new_sums = old_sums + gradient**2
            z[features] += (
                gradient
                - (np.sqrt(new_sums) - np.sqrt(old_sums)) / self.alpha * weights
            )
            sq_grad_sums[features] = new_sums
        return self._leader(z, sq_grad_sums)

    def _leader(self, z: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hashed feature; its size is independent of the corpus."""

    ngrams: HashedNgrams
    weights: np.ndarray

    def chance(self, spark: SparkSession) -> Column:
        """Return the predicted probability of label 1, based only on each row's full ``text``.

        Null and empty texts are scored as texts with no words.
        """
        prepare_session(spark)
        model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            scores = [
                model.value.chances(texts[rows]) for rows in iter_text_slices(texts)
            ]
            return pa.array(np.concatenate(scores))

        return score(sanitised_text())

    def chances(self, texts: pa.Array) -> np.ndarray:
        features, values = self.ngrams.of(texts)
        products = self.weights[features.values] * values
        return _logistic(np.bincount(features.owners, products, len(texts)))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 48_000,
    shard_examples: int = 4_000,
    ngrams: HashedNgrams = HashedNgrams(),
    ftrl: Ftrl = Ftrl(),
) -> QualityModel:
    """Fit a model to the binary ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

    At most ``max_examples`` labelled ids are sampled by hash, so training is deterministic. Null
    ids and labels other than 0 and 1 are ignored. Ids are deduplicated, keeping the lowest label
    and the first text in sort order. With no examples, as when a table is empty, every text scores
    0.5. Other columns of either table are ignored, regardless of their names.
    """
    prepare_session(docs.sparkSession)
    dimension = 1 << ngrams.bits
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    num_labelled = valid_labels.count()
    num_shards = max(math.ceil(min(num_labelled, max_examples) / shard_examples), 1)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in ("draw", "doc_id")])
        texts = shard["text"].combine_chunks()
        examples = []
        for rows in iter_text_slices(texts):
            features, values = ngrams.of(texts[rows])
            feature_idx = Ragged(
                features.values.astype(np.int32), features.bounds
            ).rows()
            feature_values = Ragged(values.astype(np.float32), features.bounds).rows()
            examples += zip(
                feature_idx,
                feature_values,
                shard["label"][rows].to_pylist(),
                strict=True,
            )
        weights = ftrl.train(examples, dimension)
        nonzero_idx = np.flatnonzero(weights)
        return pa.table({"feature": nonzero_idx, "weight": weights[nonzero_idx]})

    # Pre-filter so the top-k has few rows to merge; the top-k bounds the size of the broadcast.
    sampled_labels = (
        valid_labels.withColumn(
            "draw", F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
        )
        .filter(F.col("draw") * num_labelled <= 2 * max_examples)
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    examples = (
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "draw", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(num_shards)))
        .repartitionById(num_shards, "shard")
    )
    shard_weights = examples.groupBy("shard").applyInArrow(
        train_shard, "feature long, weight double"
    )
    # Sum as decimals so that the result does not depend on aggregation order.
    total = F.sum(F.col("weight").cast("decimal(18,9)")).cast("double")
    averaged = (
        shard_weights.groupBy("feature")
        .agg((total / num_shards).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(dimension, np.float32)
    weights[averaged["feature"].to_numpy()] = averaged["weight"].to_numpy()
    return QualityModel(ngrams, weights)


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
