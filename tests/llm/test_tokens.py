"""Token counts, ids and token files match the reference tokenizers' output on unsplit texts."""

import os
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from branchwise.llm import bpe, queries
from branchwise.llm.arrays import Ragged
from branchwise.llm.token_counts import LengthTable, count_tokens
from branchwise.llm.token_files import (
    BATCH_TOKENS,
    TokenSequenceReader,
    read_token_files,
    write_token_files,
)
from branchwise.llm.vocabulary import ByteLevelEncoder, get_default_tokenizer_path
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    library,
    library_ids,
    edge_case_rows,
)
from tests.meter import metered
from tests.support import get_physical_plan

FRAGMENTS = [
    *" \n\t'sldvretm.,-07a=é日🙂  \u0085",
    "<|endoftext|>",
    "the",
    "'ll",
    "a" * 70,
    " " * 50,
]
edge_case_text = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=300).map("".join) | st.text()
)


@pytest.fixture(scope="module")
def encoder():
    return ByteLevelEncoder(Path(get_default_tokenizer_path()).read_bytes())


def encode_texts(encoder, texts):
    return list(encoder.encode(Ragged.of_bytes(pa.array(texts, pa.string()))).rows())


@settings(deadline=None, max_examples=200)
@given(st.lists(edge_case_text, max_size=4))
def test_cached_pre_token_encoding_matches_reference(encoder, texts):
    assert [ids.tolist() for ids in encode_texts(encoder, texts)] == list(
        map(library_ids, texts)
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(edge_case_text, min_size=1, max_size=6), st.integers(1, 30))
def test_merged_chunk_encodings_match_full_text_encoding(encoder, chunks, repeats):
    chunks = [chunk * repeats for chunk in chunks]
    assert bpe.merge_encodings(
        encode_texts(encoder, chunks), encoder
    ).tolist() == library_ids("".join(chunks))


@pytest.mark.parametrize("unit", ["a", "=", "0", " ", "ab", "🙂", "<|endoftext|>"])
def test_merge_handles_cascading_token_boundary_shifts(encoder, unit):
    text = unit * 5000
    encoded_chunks = encode_texts(
        encoder, [text[i : i + 1001] for i in range(0, len(text), 1001)]
    )
    assert bpe.merge_encodings(encoded_chunks, encoder).tolist() == library_ids(text)


def test_length_table_has_no_false_positives():
    def to_ragged(*texts):
        return Ragged.of_bytes(pa.array(texts))

    table = LengthTable(to_ragged("a" * 15), np.array([4]))
    lookup_keys = to_ragged("a" * 15, "a" * 14, "a" * 16, "a" * 271, "a" * 14 + "b", "")
    assert table.get(lookup_keys).tolist() == [4, 0, 0, 0, 0, 0]


def test_length_table_is_built_without_shuffle_or_full_scan(spark, monkeypatch):
    entries, original_init = [], LengthTable.__init__

    def spy_init(table, parts, counts):
        entries.extend(zip(parts.as_binary().to_pylist(), counts.tolist(), strict=True))
        original_init(table, parts, counts)

    monkeypatch.setattr(LengthTable, "__init__", spy_init)
    text_expr = "concat(repeat(' zqxj zqxj the', 50), ' ', id) AS text"
    docs_df = spark.range(1_000_000, numPartitions=1000).selectExpr(text_expr)
    with metered(spark) as metrics:
        count_tokens(docs_df, table_entries=2, sample_bytes=1 << 20)
    assert entries == [
        (word.encode(), len(library_ids(word))) for word in (" zqxj", " the")
    ]
    assert metrics.rows_shuffled == 0 and 0 < metrics.rows_read < 20_000


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_on_edge_case_rows(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = edge_case_rows()
    texts = [text or "" for _, text in rows]
    if name.endswith(".model"):
        encodings = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encodings = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    result = count_tokens(documents(spark, rows), path, table_entries=50).collect()
    expected = Counter(
        (*row, len(ids)) for row, ids in zip(rows, encodings, strict=True)
    )
    assert Counter((row.doc_id, row.text, row.n_tokens) for row in result) == expected
    assert {row[column] for row in result for column in CONFLICTING_COLUMNS} == {"kept"}


@pytest.mark.parametrize("leaf_chars", [7, 16_384])
def test_edge_case_rows_round_trip(spark, leaf_chars):
    rows = [
        (doc_id, text and text[: 1000 * leaf_chars])
        for doc_id, text in edge_case_rows()
    ]
    result = bpe.decode(
        bpe.encode(documents(spark, rows), leaf_chars=leaf_chars)
    ).collect()
    expected = Counter(
        (doc_id, tuple(library_ids(text)), text or "") for doc_id, text in rows
    )
    assert Counter((row.doc_id, tuple(row.ids), row.text) for row in result) == expected


def test_decoding_arbitrary_ids_matches_reference(spark):
    # Synthetic ids: partial UTF-8 sequences, out-of-vocabulary ids, and every token once.
    id_lists = [[], [8582, 25], [158, 222, 60_000, 50_256], list(range(50_257))]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1, 64]]], "ids array<int>"
    )
    expected = [library().decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.text for row in bpe.decode(ids_df).collect()] == [*expected, "", "a"]


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            documents(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_token_files_contain_all_ids_in_order(spark, tmp_path, end_id):
    rows = [*edge_case_rows(), (50, "! ?" * BATCH_TOKENS)]
    write_token_files(
        documents(spark, rows), str(tmp_path), end_id, sequence_length=100
    )
    (tmp_path / "000000-lost-attempt.tokens.arrows").write_bytes(b"cut off")

    stored = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = Counter((doc_id, *library_ids(text), end_id) for doc_id, text in rows)
    assert Counter((row.doc_id, *row.ids) for row in stored) == expected
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored] == [*non_null_ids, None]

    sequences = list(TokenSequenceReader(str(tmp_path)))
    assert {len(column) for seq in sequences for column in seq.values()} == {100}
    ids, mask, is_doc_start = (
        np.concatenate([seq[name] for seq in sequences]) for name in sequences[0]
    )
    assert ids[mask].tolist() == [token for row in stored for token in row.ids]
    assert np.flatnonzero(is_doc_start[mask]).tolist() == [row.start for row in stored]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(tmp_path), end_id)


def test_sequence_reads_are_zero_copy(spark, tmp_path):
    output_dir = f"{tmp_path}/token files"
    write_token_files(documents(spark, edge_case_rows()), output_dir, 0)
    reader = TokenSequenceReader(output_dir)
    allocated_before = pa.total_allocated_bytes()
    sequences = [reader[i] for i in range(len(reader))]
    assert len(sequences) > 10 and pa.total_allocated_bytes() <= allocated_before


def test_empty_input_returns_no_rows(spark, tmp_path):
    docs_df = documents(spark, [])
    write_token_files(docs_df, str(tmp_path), 0)
    results = [
        count_tokens(docs_df),
        bpe.decode(bpe.encode(docs_df)),
        read_token_files(spark, str(tmp_path)),
    ]
    assert [df.collect() for df in results] == [[], [], []]


def test_reports_match_reference_on_sample_data(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    counts, digests, stored, start = [], [], [], 0
    for doc_id, text in zip(
        table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True
    ):
        ids = np.array(library_ids(text), "<u4")
        content = (text or "").encode()
        counts.append((doc_id, len(content), len(ids), len(ids) > 512))
        digests.append(
            (doc_id, len(ids), sha256(ids).hexdigest(), sha256(content).hexdigest())
        )
        stored.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(ids.tobytes() + bytes(4)))
        )
        start += len(ids) + 1
    counts_df = queries.token_counts(spark, small_dir)
    assert "Exchange" not in get_physical_plan(counts_df)
    assert sorted(counts_df.collect()) == counts
    assert sorted(queries.bpe_round_trip(spark, small_dir).collect()) == digests
    assert sorted(queries.token_files(spark, small_dir).collect()) == stored
