"""Recompression (Jeż, 2015): a parse in which equal word sequences get equal inner symbols.

Words are the level-0 symbols. Each round replaces every run of one symbol with a new symbol, then
partitions the alphabet into a left and a right half and replaces every left-right pair. A new
symbol is identified by a hash of its parts, and one bit of that hash selects its half. All tasks
therefore derive the same symbols without a shared dictionary or a shuffle between rounds.

Near the ends of a repeated segment, the parse depends on the surrounding text. Each symbol
therefore tracks its *context*: the words that were read to form it. The same context always yields
the same symbol. A segment that is recompressed in isolation reduces to a single top symbol that
depends only on its own words, so that symbol's hash serves as a global fingerprint of the segment.
"""

from typing import NamedTuple

import numpy as np

from branchwise.llm.arrays import differs_from_previous, splitmix64_mix, build_ranges

ROUNDS = 4
# Shorter contexts match by chance too often to indicate a long duplicate.
MIN_CONTEXT_WORDS = 6

_WORDS_PER_BATCH = 1 << 18
# Odd multipliers that distinguish run hashes from ordered-pair hashes.
_RUN = np.uint64(0xD6E8FEB86659FD93)
_PAIR = np.uint64(0xA0761D6478BD642F)


class Level(NamedTuple):
    """A text's symbols at one parse level: hash, first word index, and context start and end."""

    names: np.ndarray
    starts: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray

    def take(self, indices: np.ndarray) -> "Level":
        return Level(*(column[indices] for column in self))


def find_window_anchors(
    words: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor start and length for the window that begins at each word.

    The anchor is the context of a high-level symbol that lies within the window, or the whole
    window if there is none. It depends only on the window's content, so equal windows have the same
    anchor at the same offset. Short contexts are preferred because more windows can share them.
    """
    symbols, _, lefts, rights = _find_high_level_symbols(words, window)
    context_lengths = (rights - lefts).astype(np.int64)
    priority = (window + 1 - context_lengths) << 48 | (symbols >> 48).view(
        np.int64
    ) << 32
    first_windows = np.maximum(rights - window, 0)
    best = _compute_covering_maximum(
        first_windows, lefts, priority | np.arange(1, len(symbols) + 1), len(words)
    )
    anchor_ids = best & 0xFFFFFFFF
    starts = np.where(
        anchor_ids > 0, np.append(0, lefts)[anchor_ids], np.arange(len(words))
    )
    return starts, np.append(window, context_lengths)[anchor_ids]


def compute_top_symbols(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Reduce each word segment to one symbol and return its hash, signed to fit a Spark long."""
    top_symbols = np.zeros(len(starts), np.uint64)
    batch_size = max(_WORDS_PER_BATCH // int(lengths.max(initial=1)), 1)
    for offset in range(0, len(starts), batch_size):
        ranges = build_ranges(
            starts[offset : offset + batch_size], lengths[offset : offset + batch_size]
        )
        symbols = words[ranges.values]
        segment_ids = ranges.owners.astype(np.int32)
        round_index = 0
        while len(symbols):
            symbols, segment_ids = _run_recompression_round(
                symbols, segment_ids, round_index
            )
            is_first = differs_from_previous(segment_ids)
            is_top = is_first & np.append(is_first[1:], True)
            if is_top.any():
                top_symbols[offset + segment_ids[is_top]] = symbols[is_top]
                symbols = symbols[~is_top]
                segment_ids = segment_ids[~is_top]
            round_index += 1
    return top_symbols.view(np.int64)


def _run_recompression_round(
    symbols: np.ndarray, segment_ids: np.ndarray, round_index: int
) -> tuple[np.ndarray, ...]:
    """Compress runs and then left-right pairs, without crossing segment boundaries."""
    is_run_start = differs_from_previous(symbols, segment_ids)
    if not is_run_start.all():
        run_starts = np.flatnonzero(is_run_start)
        symbols = _hash_runs(symbols, run_starts)
        segment_ids = segment_ids[run_starts]
    # Each round partitions the alphabet differently, so adjacent symbols are eventually paired.
    is_left = (
        symbols * (splitmix64_mix(np.full(1, round_index + 1, np.uint64)) | 1)
    ).view(np.int64) < 0
    is_pair_end = np.append(
        False, is_left[:-1] & ~is_left[1:] & (segment_ids[:-1] == segment_ids[1:])
    )
    keep_indices = np.flatnonzero(~is_pair_end)
    return (
        _hash_pairs(symbols, np.flatnonzero(is_pair_end))[keep_indices],
        segment_ids[keep_indices],
    )


def _hash_runs(symbols: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Return one symbol per run in ``run_starts``. Runs of length 1 keep their original symbol."""
    runs = symbols[run_starts]
    run_lengths = np.diff(run_starts, append=len(symbols))
    repeated = np.flatnonzero(run_lengths > 1)
    runs[repeated] = splitmix64_mix(
        runs[repeated] + run_lengths[repeated].view(np.uint64) * _RUN
    )
    return runs


def _hash_pairs(symbols: np.ndarray, pair_ends: np.ndarray) -> np.ndarray:
    """Return a copy of ``symbols`` with each pair's first symbol replaced by the pair's hash."""
    paired = symbols.copy()
    paired[pair_ends - 1] = splitmix64_mix(
        symbols[pair_ends - 1] * _PAIR + symbols[pair_ends]
    )
    return paired


def _find_high_level_symbols(words: np.ndarray, window: int) -> Level:
    positions = np.arange(len(words), dtype=np.int32)
    level = Level(words, positions, positions, positions + 1)
    candidates = [level.take(positions[:0])]
    for round_index in range(ROUNDS if len(words) else 0):
        level, pairs = _compress_pairs(
            _compress_runs(level, words), round_index, len(words)
        )
        context_lengths = pairs.rights - pairs.lefts
        is_in_bounds = (pairs.lefts >= 0) & (pairs.rights <= len(words))
        has_valid_length = (context_lengths >= MIN_CONTEXT_WORDS) & (
            context_lengths <= window
        )
        candidates.append(pairs.take(np.flatnonzero(is_in_bounds & has_valid_length)))
    return Level(*map(np.concatenate, zip(*candidates, strict=True)))


def _compress_runs(level: Level, words: np.ndarray) -> Level:
    run_starts = np.flatnonzero(differs_from_previous(level.names))
    run_ends = np.append(run_starts[1:], len(level.names)) - 1
    symbols = _hash_runs(level.names, run_starts)
    starts = level.starts[run_starts]

    # One differing word usually proves a run ends; otherwise the whole adjacent symbol is needed.
    first_words = words[starts]
    last_words = words[np.append(starts[1:], len(words)) - 1]
    lefts = level.lefts[run_starts]
    rights = level.rights[run_ends]
    lefts[1:] = np.minimum(lefts[1:], starts[1:] - 1)
    rights[:-1] = np.maximum(rights[:-1], starts[1:] + 1)
    same_last_word = np.flatnonzero(last_words[1:] == last_words[:-1])
    lefts[same_last_word + 1] = level.lefts[run_ends[same_last_word]]
    same_first_word = np.flatnonzero(first_words[1:] == first_words[:-1])
    rights[same_first_word] = level.rights[run_starts[same_first_word + 1]]
    lefts[0], rights[-1] = -1, len(words) + 1
    return Level(symbols, starts, lefts, rights)


def _compress_pairs(
    level: Level, round_index: int, word_count: int
) -> tuple[Level, Level]:
    """Merge left-right pairs and return the next level and its newly created symbols."""
    is_left = (level.names >> round_index & 1).astype(bool)
    # A left symbol's context extends over the next symbol, and a right one's over the previous.
    lefts = np.where(is_left, level.lefts, np.append(np.int32(-1), level.lefts[:-1]))
    rights = np.where(
        is_left, np.append(level.rights[1:], np.int32(word_count + 1)), level.rights
    )
    is_pair_end = np.append(False, is_left[:-1] & ~is_left[1:])
    pair_ends = np.flatnonzero(is_pair_end)
    merged = Level(_hash_pairs(level.names, pair_ends), level.starts, lefts, rights)
    return merged.take(np.flatnonzero(~is_pair_end)), merged.take(pair_ends - 1)


def _compute_covering_maximum(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value of the inclusive ranges covering each position, or 0 if none do.

    Each range is split into two overlapping power-of-two blocks, which are halved down to size 1.
    """
    powers = np.log2(ends - starts + 1).astype(np.int64)
    maxima = np.zeros(size, np.int64)
    for power in range(powers.max(initial=0), -1, -1):
        width = 1 << power
        indices = np.flatnonzero(powers == power)
        maxima[width:] = np.maximum(maxima[width:], maxima[:-width])
        np.maximum.at(maxima, starts[indices], values[indices])
        np.maximum.at(maxima, ends[indices] - width + 1, values[indices])
    return maxima
