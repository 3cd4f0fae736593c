"""Vectorized word splitting and 64-bit fingerprints of words and word spans."""

from typing import NamedTuple

import numpy as np
import xxhash

from branchwise.llm.arrays import ByteReader, Ragged, splitmix64_mix, build_ranges

WHITE_SPACE = b" \t\n\v\f\r"

# Words longer than this are rare and are hashed individually.
_SHORT_WORD_BYTES = 32
# The odd base of the polynomial rolling hash over word hashes, and its inverse modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Byte range and hash of each word; text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, width: int) -> Ragged:
        """Return the start index of every sliding window of ``width`` words within each text."""
        return build_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_idx, "right") - 1


def build_class_table(*classes: bytes) -> bytes:
    """Build a lookup table from byte to class index. Unlisted bytes map to ``len(classes)``."""
    return bytes(
        next(
            (index for index, members in enumerate(classes) if byte in members),
            len(classes),
        )
        for byte in range(256)
    )


def classify_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-byte lookup table and return a new array."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


_WHITE_SPACE_CLASSES = build_class_table(WHITE_SPACE)


def split_words(texts: Ragged, classes: np.ndarray | None = None) -> Words:
    """Split texts into runs of bytes of the same nonzero class; by default, split on whitespace."""
    if classes is None:
        classes = classify_bytes(texts.values, _WHITE_SPACE_CLASSES)
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[texts.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(classes[boundaries[:-1]] != 0)
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]
    hashes = _hash_words(texts.values, starts, ends - starts)
    return Words(starts, ends, hashes, np.searchsorted(starts, texts.bounds))


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    reader = ByteReader(data)
    hashes = splitmix64_mix(
        reader.read(starts, lengths) + lengths.astype(np.uint64) * np.uint64(_BASE)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        chunks = reader.read(starts[pending] + offset, lengths[pending] - offset)
        hashes[pending] = splitmix64_mix(hashes[pending] ^ chunks)
        pending = pending[lengths[pending] > offset + 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


class Fingerprints:
    """Computes the Karp-Rabin fingerprint of any word span in constant time from prefix sums."""

    def __init__(self, hashes: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(hashes), _BASE, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )
        self._shifts = np.cumprod(np.full(len(hashes) + 1, _INVERSE_BASE, np.uint64))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return each span's fingerprint as a signed 64-bit integer, matching Spark's long type."""
        sums = self._sums[starts + lengths] - self._sums[starts]
        return splitmix64_mix(sums * self._shifts[starts]).view(np.int64)
