"""Splitting by character class produces the same pre-tokens as the split regex."""

from itertools import product

import hypothesis
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from branchwise.llm.arrays import Ragged
from branchwise.llm.pre_tokens import SPLIT_PATTERN, split

_REFERENCE_SPLITTER = Split(Regex(SPLIT_PATTERN), "isolated")
# Characters of each class (1-4 UTF-8 bytes), plus those needed to form every contraction.
_EDGE_CASE_CHARS = (
    "''' \t\n\x0b\x1c\x00\x85\xa0\u2003\u3000\u200bstrevmldSé語𐐷7٣𝟡.,€😀\u0301"
)


def assert_splits_match_regex(texts):
    pre_tokens = split(Ragged.of_bytes(pa.array(texts, pa.string()))).as_binary()
    expected = [
        match
        for text in texts
        for match, _ in _REFERENCE_SPLITTER.pre_tokenize_str(text or "")
    ]
    assert pre_tokens.cast(pa.string()).to_pylist() == expected


def test_matches_regex_for_all_short_texts_in_one_batch():
    sequences_by_length = (
        product("' \n\u3000slé7.", repeat=length) for length in range(6)
    )
    assert_splits_match_regex(
        ["".join(chars) for sequences in sequences_by_length for chars in sequences]
    )


@hypothesis.settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.text(_EDGE_CASE_CHARS, max_size=30) | st.text(max_size=8),
        max_size=6,
    )
)
def test_matches_regex_for_batches_with_null_and_empty_texts(texts):
    assert_splits_match_regex(texts)


def test_matches_regex_for_every_unicode_character():
    code_points = [*range(0xD800), *range(0xE000, 0x110000)]
    assert_splits_match_regex(["".join(map(chr, code_points))])


def test_long_text_without_spaces_splits_into_short_pre_tokens():
    pre_tokens = split(Ragged.of_bytes(pa.array(["今天下雨，明天放晴。" * 100_000])))
    assert len(pre_tokens.lengths) == 400_000 and pre_tokens.lengths.max() == 12
