"""The classifier is accurate on held-out documents, is deterministic and handles edge-case rows."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from branchwise.llm import queries
from branchwise.llm.quality import Ftrl, HashedNgrams, QualityModel, fit_quality_model
from tests.llm.corpus import documents, edge_case_rows, random_text


def accuracy_by_class(predictions, labels, label_col):
    accuracy = F.avg((F.col("predicted") == F.col(label_col)).cast("int"))
    return dict(
        predictions.join(labels, "doc_id").groupBy(label_col).agg(accuracy).collect()
    )


def test_meets_target_accuracy_on_held_out_documents(spark, medium_dir):
    report = queries.quality_scores(spark, medium_dir)
    labels = queries.read_table(spark, medium_dir, "labels")
    accuracy = accuracy_by_class(report.filter("held_out"), labels, "quality")
    assert accuracy[1] >= 0.99 and accuracy[0] >= 0.85
    for row in report.collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)


def test_sharded_training_on_capped_sample_is_deterministic_and_accurate(
    spark, medium_dir
):
    docs, labels = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.filter(~queries.is_held_out())
    first_model, second_model = (
        fit_quality_model(df, train_labels, max_examples=250, shard_examples=125)
        for df in (docs, docs.union(docs).repartition(5))
    )
    assert np.array_equal(first_model.weights, second_model.weights)
    predictions = docs.select(
        "doc_id", (first_model.chance(spark) >= 0.5).cast("int").alias("predicted")
    )
    assert (
        min(
            accuracy_by_class(
                predictions, labels.filter(queries.is_held_out()), "quality"
            ).values()
        )
        > 0.8
    )


def test_training_and_scoring_match_reference_ftrl_on_unhashed_ngrams():
    ftrl = Ftrl()
    z = Counter()
    squared_grads = Counter()

    def extract_features(text):
        words = text.split()
        words = [
            "ditto" if word == previous else word
            for previous, word in zip(["", *words], words)
        ]
        counts = Counter(["intercept", "brevity", *zip(words), *zip(words, words[1:])])
        norm = math.hypot(*counts.values())
        return {name: count / norm for name, count in counts.items()} | {"intercept": 1}

    def compute_weight(name):
        thresholded = math.copysign(max(abs(z[name]) - ftrl.l1, 0), z[name])
        return -thresholded / (
            (ftrl.beta + math.sqrt(squared_grads[name])) / ftrl.alpha + ftrl.l2
        )

    def predict_proba(text):
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(name) * x
                    for name, x in extract_features(text).items()
                )
            )
        )

    texts = [random_text(seed, seed % 20, 12 if seed % 2 else 20) for seed in range(60)]
    labels = [seed % 2 for seed in range(40)]
    for text, label in list(zip(texts, labels)) * ftrl.epochs:
        error = predict_proba(text) - label
        for name, value in extract_features(text).items():
            updated_sum = squared_grads[name] + (error * value) ** 2
            sigma = (
                math.sqrt(updated_sum) - math.sqrt(squared_grads[name])
            ) / ftrl.alpha
            z[name] += error * value - sigma * compute_weight(name)
            squared_grads[name] = updated_sum

    ngrams = HashedNgrams(bits=22)
    indices, values = ngrams.of(pa.array(texts))
    examples = zip(indices.rows(), indices._replace(values=values).rows(), labels)
    model = QualityModel(ngrams, ftrl.train(list(examples), 1 << ngrams.bits))
    assert model.chances(pa.array(texts)) == pytest.approx(
        list(map(predict_proba, texts))
    )


def test_single_update_matches_formula_and_l1_zeroes_weak_features():
    example = (np.array([0, 1]), np.array([1.0, 0.1]), 1)
    weights = Ftrl(alpha=2, beta=1, l1=0.1, l2=0.25, epochs=1).train([example], 3)
    assert weights == pytest.approx([(0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25), 0, 0])


@pytest.mark.parametrize(
    "marks", [[], [(0, 0), (0, 1), (3, 1), (4, None), (None, 1), (5, 7), (99, 1)]]
)
def test_scores_all_edge_case_rows(spark, marks):
    docs = documents(spark, edge_case_rows())
    model = fit_quality_model(
        docs, spark.createDataFrame(marks, "doc_id long, quality int")
    )
    scores = docs.select("text", model.chance(spark)).collect()
    assert (
        len(scores) == len(edge_case_rows()) and dict(scores)[None] == dict(scores)[""]
    )
    assert all(0 < score < 1 if marks else score == 0.5 for _, score in scores)
    assert documents(spark, []).select(model.chance(spark)).collect() == []
