"""Vectorised pre-tokenization that reproduces the standard byte-level BPE split regex.

Match boundaries depend only on the classes of a few neighbouring characters, so a whole batch of
texts, in any script, can be split with a few array comparisons instead of running the regex.
"""

import string

import numpy as np
from tokenizers import Regex, normalizers

from branchwise.llm.arrays import ByteReader, Ragged
from branchwise.llm.words import WHITE_SPACE, build_class_table, classify_bytes

# The default pre-tokens: contractions, and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = [
    branch.encode() for branch in SPLIT_PATTERN.split("|") if branch[0] == "'"
]
_SPACE = 0
_ASCII_CLASSES = build_class_table(
    WHITE_SPACE, string.ascii_letters.encode(), string.digits.encode()
)
# Replaces each non-ASCII character with an ASCII placeholder of the same class.
_CLASS_PLACEHOLDERS = {r"\p{L}": "a", r"\p{N}": "0", r"\s": " ", "[^a0 ]": "."}
_TO_ASCII = normalizers.Sequence(
    [
        normalizers.Replace(Regex(pattern), char)
        for pattern, char in _CLASS_PLACEHOLDERS.items()
    ]
)


def split(texts: Ragged) -> Ragged:
    """Split each valid UTF-8 text independently into exactly the matches of ``SPLIT_PATTERN``."""
    content = texts.values
    classes = _classify_characters(texts.values)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[texts.bounds] = False

    # Split off the last whitespace before another class; a plain space joins the next pre-token.
    is_last_space = (classes == _SPACE) & is_boundary[1:]
    is_boundary[1:] &= ~(is_last_space & (content == ord(" ")))
    is_continuation = _is_continuation_byte(content)
    for _ in range(2):
        is_last_space[:-1] |= (is_last_space & is_continuation)[1:]
    is_boundary[:-1] |= is_last_space & ~is_continuation
    is_boundary[texts.bounds] = True

    starts = np.flatnonzero((content == ord("'")) & is_boundary[:-1])
    remaining_bytes = (
        texts.bounds[np.searchsorted(texts.bounds, starts, "right")] - starts
    )
    reader = ByteReader(content)
    for contraction in _CONTRACTIONS:
        lookahead = reader.read(starts, np.minimum(remaining_bytes, len(contraction)))
        match_starts = starts[lookahead == int.from_bytes(contraction, "little")]
        is_boundary[match_starts + 1], is_boundary[match_starts + len(contraction)] = (
            False,
            True,
        )
    return Ragged(content, np.flatnonzero(is_boundary))


def _classify_characters(content: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    classes = classify_bytes(content, _ASCII_CLASSES).copy()
    is_non_ascii = content >= 0x80
    non_ascii = content[is_non_ascii]
    code_points = np.frombuffer(non_ascii.tobytes().decode().encode("utf-32-le"), "<u4")
    distinct, inverse = np.unique(code_points, return_inverse=True)
    placeholders = _TO_ASCII.normalize_str(
        distinct.tobytes().decode("utf-32-le")
    ).encode()
    char_classes = classify_bytes(np.frombuffer(placeholders, np.uint8), _ASCII_CLASSES)
    classes[is_non_ascii] = char_classes[inverse][
        np.cumsum(~_is_continuation_byte(non_ascii)) - 1
    ]
    return classes


def _is_continuation_byte(content: np.ndarray) -> np.ndarray:
    return content & 0xC0 == 0x80
