"""Text templates: lower-case words, with typed placeholders for numbers, names and units."""

import string
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from branchwise.llm.arrays import Ragged, splitmix64_mix
from branchwise.llm.words import Words, build_class_table, classify_bytes, split_words

LITERAL, PRONOUN, NUMBER, UNIT, NAME = range(5)

# English words by kind. The literals often start a sentence and must not be mistaken for names.
# Slashes separate alternative spellings of the same value.
LISTED_WORDS = {
    LITERAL: """
        a after all an and as at before but by calculate compute each every find for from given how
        i if in it of on so suppose that the then there these this to we what when where which who
        why with you
    """,
    PRONOUN: "he her hers herself him himself his she their them they",
    NUMBER: """
        0/zero 1/one 2/two 3/three 4/four 5/five 6/six 7/seven 8/eight 9/nine 10/ten 11/eleven
        12/twelve 13/thirteen 14/fourteen 15/fifteen 16/sixteen 17/seventeen 18/eighteen 19/nineteen
        20/twenty 30/thirty 40/forty 50/fifty 60/sixty 70/seventy 80/eighty 90/ninety
        hundred thousand million billion dozen
    """,
    UNIT: """
        mm cm/centimeter/centimeters/centimetre/centimetres m/meter/meters/metre/metres
        km/kilometer/kilometers/kilometre/kilometres inch/inches ft/foot/feet yard/yards mile/miles
        mph mg g/gram/grams kg/kilogram/kilograms oz/ounce/ounces lb/lbs/pound/pounds ton/tons
        ml l/liter/liters/litre/litres cup/cups pint/pints gallon/gallons
        second/seconds minute/minutes hour/hours day/days week/weeks month/months year/years
        cent/cents dollar/dollars euro/euros yen degree/degrees percent
    """,
}

# Inclusive code point ranges of punctuation and currency signs: general, East Asian and full-width.
WIDE_MARKS = ((0x2000, 0x20FF), (0x3000, 0x303F), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20))
# Ranges of kana and Chinese characters. These scripts use no spaces, so each character is a word.
UNSPACED_SCRIPTS = ((0x3040, 0x30FF), (0x3400, 0x9FFF))

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_WORD_CLASSES = build_class_table(
    bytes(byte for byte in range(128) if byte not in _ALPHANUMERIC)
)


class TokenizedTexts(NamedTuple):
    """Tokenized texts. Windows match on ``words.hashes``; ``values`` holds each slot's words."""

    words: Words
    kinds: np.ndarray
    values: pa.Array


def tokenize_with_templates(texts: pa.Array) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Return the literal and the templated tokens of the texts, ignoring case and punctuation.

    Any unlisted word with a capital letter is treated as a name. This misclassifies words in a text
    whose case was changed throughout, but such a text still matches on its literal tokens.
    """
    lowered = Ragged.of_bytes(pc.utf8_lower(texts))
    words = _split_plain_words(lowered)
    original_words = _split_plain_words(Ragged.of_bytes(texts))
    kinds = (words.hashes != original_words.hashes) * np.uint8(NAME)
    listed_hashes, listed_kinds, canonical_hashes = _build_word_lookup()
    lookup_indices = pc.index_in(words.hashes, listed_hashes).fill_null(-1).to_numpy()
    kinds = np.where(lookup_indices < 0, kinds, listed_kinds[lookup_indices])
    kinds[_is_digit(lowered.values[words.starts])] = NUMBER
    canonical_words = words._replace(
        hashes=np.where(
            lookup_indices < 0, words.hashes, canonical_hashes[lookup_indices]
        )
    )
    literal_tokens = TokenizedTexts(
        words, np.zeros_like(kinds), pa.array([], pa.list_(pa.int64()))
    )
    return literal_tokens, _build_template(lowered, canonical_words, kinds)


def _build_template(texts: Ragged, words: Words, kinds: np.ndarray) -> TokenizedTexts:
    # Merge multi-word values such as "Mary Ann" or "twenty-five" into a single slot.
    candidates = np.flatnonzero((kinds[1:] == kinds[:-1]) & (kinds[1:] > PRONOUN)) + 1
    gap_starts = words.ends[candidates - 1]
    is_joined = (words.starts[candidates] == gap_starts + 1) & np.isin(
        texts.values[gap_starts], list(b" -")
    )
    is_slot_start = np.ones(len(kinds) + 1, bool)
    is_slot_start[candidates[is_joined]] = False
    is_slot_start[words.bounds] = True
    slot_bounds = np.flatnonzero(is_slot_start)
    slot_starts = slot_bounds[:-1]
    values = Ragged(words.hashes.view(np.int64), slot_bounds).as_lists()
    kinds = kinds[slot_starts]
    placeholders = splitmix64_mix(np.arange(NAME + 1, dtype=np.uint64))
    terms = np.where(kinds == LITERAL, words.hashes[slot_starts], placeholders[kinds])
    bounds = np.searchsorted(slot_starts, words.bounds)
    return TokenizedTexts(
        Words(
            words.starts[slot_starts], words.ends[slot_bounds[1:] - 1], terms, bounds
        ),
        kinds,
        values,
    )


def _split_plain_words(texts: Ragged) -> Words:
    data = np.concatenate([texts.values, np.zeros(2, np.uint8)])
    byte_classes = classify_bytes(data, _WORD_CLASSES)
    # In UTF-8, Latin-1 symbols (U+0080 to U+00BF) take two bytes and the other marks take three.
    byte_classes[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = 0
    wide_indices = np.flatnonzero(data >> 4 == 0xE)[:, None] + np.arange(3)
    code_points = (data[wide_indices] & [0x0F, 0x3F, 0x3F]) @ [1 << 12, 1 << 6, 1]
    byte_classes[wide_indices[_in_code_point_ranges(code_points, WIDE_MARKS)]] = 0
    # Alternate the class so that adjacent characters become separate words.
    unspaced_indices = wide_indices[
        _in_code_point_ranges(code_points, UNSPACED_SCRIPTS)
    ]
    byte_classes[unspaced_indices] = 2 + np.arange(len(unspaced_indices))[:, None] % 2
    # A point or comma between two digits of the same text is part of the number.
    after_digit = np.flatnonzero(_is_digit(data)) + 1
    separators = after_digit[
        np.isin(data[after_digit], list(b".,")) & _is_digit(data[after_digit + 1])
    ]
    byte_classes[np.setdiff1d(separators, [texts.bounds, texts.bounds - 1])] = 1
    return split_words(texts, byte_classes[:-2])


def _in_code_point_ranges(
    code_points: np.ndarray, ranges: tuple[tuple[int, int], ...]
) -> np.ndarray:
    return np.logical_or.reduce(
        [(first <= code_points) & (code_points <= last) for first, last in ranges]
    )


def _is_digit(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("0")) < 10


@cache
def _build_word_lookup() -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return each listed word's hash, its kind, and the hash of its canonical (first) spelling."""
    entries = [
        (word, kind, spellings.partition("/")[0])
        for kind, word_list in LISTED_WORDS.items()
        for spellings in word_list.split()
        for word in spellings.split("/")
    ]
    words, kinds, canonical_words = zip(*entries, strict=True)
    hashes, canonical_hashes = (
        split_words(Ragged.of_bytes(pa.array(column))).hashes
        for column in (words, canonical_words)
    )
    return pa.array(hashes), np.array(kinds, np.uint8), canonical_hashes
