"""Word n-gram (shingle) sets and their MinHash signatures."""

import numpy as np
import pyarrow as pa
import xxhash

from branchwise.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    differs_from_previous,
    splitmix64_mix,
    build_ranges,
)
from branchwise.llm.words import Fingerprints, split_words

NUM_MIN_HASHES = 128

# Multiplying by an odd number permutes the 32-bit hashes, which are already well mixed.
_PERMUTATIONS = (
    splitmix64_mix(np.arange(1, NUM_MIN_HASHES + 1, dtype=np.uint64)).astype(np.uint32)
    | 1
)


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's sorted, distinct n-gram fingerprints.

    A text with fewer than ``width`` words, including an empty one, yields a single n-gram.
    """
    words = split_words(Ragged.of_bytes(texts))
    widths = np.minimum(words.counts, width)
    ngrams = build_ranges(words.bounds[:-1], words.counts - widths + 1)
    shingles = Fingerprints(words.hashes).of(
        ngrams.values, np.repeat(widths, ngrams.lengths)
    )
    for row in Ragged(shingles, ngrams.bounds).rows():
        row.sort()
    is_distinct = differs_from_previous(shingles)
    is_distinct[ngrams.bounds[:-1]] = True
    return Ragged(shingles[is_distinct], lengths_to_offsets(is_distinct)[ngrams.bounds])


def compute_set_digests(shingle_sets: Ragged) -> pa.Array:
    """Return a 128-bit digest of each set. Equal sets have equal digests."""
    return pa.array(map(xxhash.xxh3_128_digest, shingle_sets.rows()), pa.binary())


def compute_min_hashes(shingle_sets: Ragged) -> np.ndarray:
    """Return a MinHash signature of ``NUM_MIN_HASHES`` values for each set.

    Two sets agree on each value with probability equal to their Jaccard similarity.
    """
    hashes = shingle_sets.values.astype(np.uint32)
    min_hashes = [
        np.minimum.reduceat(hashes * multiplier, shingle_sets.bounds[:-1])
        for multiplier in _PERMUTATIONS
    ]
    return splitmix64_mix(np.column_stack(min_hashes).astype(np.uint64)).astype(
        np.int32
    )
