"""End-to-end tests that the final token IDs reflect every pipeline stage."""

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, library, edge_case_rows, random_text


def write_data_folder(spark, path, rows, labels, items):
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_removes_spam_duplicates_and_contamination_and_keeps_clean_documents(
    spark, tmp_path
):
    clean = {doc_id: random_text(doc_id, 120, 300) for doc_id in range(30)}
    # Synthetic spam.
    spam = {
        doc_id: random_text(doc_id, 60, 300).replace(" ", "$$$ ")
        for doc_id in range(30, 40)
    }
    unique_text = random_text(91, 100, 300)
    duplicate_passage = clean[3].split()[20:80]
    # Synthetic benchmark questions.
    items = [
        random_text(90, 25, 300),
        "Who wrote the novel Pride and Prejudice?",
        "小明有五个苹果，他又买了七个苹果，请问他现在一共有多少个苹果？",
    ]
    injected = {
        40: clean[1],
        41: f"{clean[2]} plus",
        42: " ".join([unique_text, *duplicate_passage]),
        **{
            43 + n: f"{random_text(92 + n, 110, 300)} {text}"
            for n, text in enumerate(items)
        },
    }
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(10, 37)]
    rows = (clean | spam | injected).items()
    data_dir = write_data_folder(spark, tmp_path, rows, labels, list(enumerate(items)))
    result = corpus_pipeline.run(spark, data_dir).collect()
    assert {row.doc_id: library().decode(row.ids) for row in result} == clean | {
        42: unique_text
    }


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_stages_preserve_schema_for_edge_case_and_empty_tables(spark, tmp_path, rows):
    data_dir = write_data_folder(spark, tmp_path, rows, [], [])
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
    # Null, empty and whitespace-only texts count as duplicates of each other.
    assert {row.doc_id for row in docs.collect()} == {doc_id for doc_id, _ in rows} - {
        1,
        2,
    }
