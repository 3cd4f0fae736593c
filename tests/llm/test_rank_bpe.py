"""The serialised model produces the same token ids as tiktoken and decodes them losslessly."""

import base64
import os
from collections import Counter
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from branchwise.llm import queries
from branchwise.llm.arrays import Ragged
from branchwise.llm.piece_model import (
    PieceEncoder,
    parse_ranks,
    serialise_model,
    to_piece,
)
from branchwise.llm.pre_tokens import SPLIT_PATTERN
from branchwise.llm.rank_bpe import DEFAULT_RANKS, RankTokenizer
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, edge_case_rows
from tests.support import row_multiset

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = [*"abs'tl 1.\n\t\x00\x1c\x85\xa0 　▁é日р🙂", "  ", "'ll", " the", "<unk>"]


@cache
def ranks_in(name=DEFAULT_RANKS):
    return parse_ranks(Path(os.environ["TOKENIZER_DIR"], name).read_bytes())


def build_encoder_pair(ranks, pattern=SPLIT_PATTERN):
    reference = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return PieceEncoder(serialise_model(ranks), pattern), reference


@cache
def encoders(name=DEFAULT_RANKS):
    return build_encoder_pair(ranks_in(name))


def assert_same_ids(texts, encoder, reference):
    ids = encoder.encode(Ragged.of_bytes(pa.array(texts, pa.string())))
    assert [row.tolist() for row in ids.rows()] == list(
        map(reference.encode_ordinary, texts)
    )
    assert [row.tobytes().decode() for row in encoder.decode(ids).rows()] == texts


@pytest.mark.parametrize("name", [DEFAULT_RANKS, "byte_bpe_50k.tiktoken"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4)
)
def test_token_ids_match_tiktoken(name, texts):
    assert_same_ids(texts, *encoders(name))


def test_unicode_character_classes_match_tiktoken():
    code_points = [code for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    assert_same_ids(["".join(f"{chr(code)}'s" for code in code_points)], *encoders())


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"[ab]{1,5}| +"])
@settings(deadline=None)
@given(
    st.lists(st.text("ab ", min_size=2, max_size=4), unique=True),
    st.text("ab ", max_size=40),
)
def test_supports_rank_gaps_and_tokens_unreachable_by_merges(pattern, tokens, text):
    ranks = SINGLE_BYTES | {
        token.encode(): 300 + 2 * i for i, token in enumerate(tokens)
    }
    assert_same_ids([text, *tokens], *build_encoder_pair(ranks, pattern))


def test_model_scores_pieces_by_negative_rank_and_disables_normalisation():
    model = SentencePieceProcessor(model_proto=serialise_model(ranks_in()))
    rank = ranks_in()[b" the"]
    assert (
        model.piece_to_id(to_piece(b" the")) == rank and model.get_score(rank) == -rank
    )
    assert model.normalize("  ﬁ  x ") == "  ﬁ  x "


@pytest.mark.parametrize(
    ("ranks", "problem"),
    [({b"a": 0}, "lacks 0x00"), (SINGLE_BYTES | {b"ab": 7}, "differ")],
)
def test_rejects_invalid_vocabulary(ranks, problem):
    lines = (
        b"%s %d" % (base64.b64encode(token), rank) for token, rank in ranks.items()
    )
    with pytest.raises(ValueError, match=problem):
        parse_ranks(b"\n".join(lines))


def test_edge_case_rows_round_trip_and_preserve_columns(spark):
    tokenizer, (_, reference) = RankTokenizer.load(spark), encoders()
    docs_df = documents(spark, edge_case_rows()).withColumn("decoded", F.lit(0))
    df = tokenizer.decode(tokenizer.encode(docs_df))
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "decoded"]
    assert Counter(
        (row.doc_id, bytes(row.decoded), *row.ids) for row in df.collect()
    ) == Counter(
        (doc_id, (text or "").encode(), *reference.encode_ordinary(text or ""))
        for doc_id, text in edge_case_rows()
    )
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []


def test_decode_skips_unknown_ids_and_preserves_partial_utf8(spark):
    lead_byte_id = ranks_in()[b"\xc3"]
    ids_df = spark.createDataFrame(
        [(None,), ([-1, None, 10**6],), ([lead_byte_id],)], "ids array<int>"
    )
    decoded = RankTokenizer.load(spark).decode(ids_df).collect()
    assert [bytes(row.decoded) for row in decoded] == [b"", b"", b"\xc3"]


def test_report_digests_match_tiktoken(spark, small_dir):
    expected = Counter()
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = np.array(encoders()[1].encode_ordinary(doc["text"] or ""), "<u4")
        digests = (
            sha256(content).hexdigest()
            for content in (ids, (doc["text"] or "").encode())
        )
        expected[(doc["doc_id"], len(ids), *digests)] += 1
    assert row_multiset(queries.rank_bpe_round_trip(spark, small_dir)) == expected
