"""Views between Arrow columns and NumPy arrays, so tasks can avoid per-word Python loops."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Process text in slices of about this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20


class Ragged(NamedTuple):
    """Variable-length rows in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """Build a ragged byte array from a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array) -> "Ragged":
        """Build a ragged array from a numeric list column. Null lists become empty rows."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls(
            column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        offsets = self.bounds.tolist()
        return (self.values[start:end] for start, end in zip(offsets, offsets[1:]))

    def as_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Build one row of consecutive integers for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return Ragged(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class ByteReader:
    """Vectorised reader that loads up to eight bytes from each of many buffer offsets."""

    def __init__(self, data: np.ndarray) -> None:
        padded = np.concatenate([data, np.zeros(16, np.uint8)])
        self._at = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))

    def read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return self._at[starts] & _LOW_BYTE_MASKS[np.clip(lengths, 0, 8)]


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text column at row boundaries into one or more slices of about ``size`` bytes."""
    starts = Ragged.of_bytes(texts).bounds[:-1]
    slice_starts = np.flatnonzero(differs_from_previous(starts // size)).tolist() or [0]
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each non-empty batch by applying :func:`iter_text_slices` to its ``text`` column."""
    for batch in filter(len, batches):
        yield from (
            batch[row_slice] for row_slice in iter_text_slices(batch["text"], size)
        )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so no group spans batches. Assumes input sorted by ``keys`` and bounded groups."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if pending and any(pending[0][key][0] != batch[key][0] for key in keys):
            yield pa.concat_batches(pending)
            pending = []
        split = np.flatnonzero(
            differs_from_previous(*(batch[key].to_numpy() for key in keys))
        )[-1]
        if split:
            yield pa.concat_batches([*pending, batch[:split]])
            pending = []
        pending.append(batch[split:])
    if pending:
        yield pa.concat_batches(pending)


def iter_key_groups(batch: pa.RecordBatch, *keys: str) -> Iterator[pa.RecordBatch]:
    """Yield each run of consecutive rows with equal values in the numeric key columns."""
    starts = np.flatnonzero(
        differs_from_previous(*(batch[key].to_numpy() for key in keys))
    )
    return (batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)]))


def merge_linked_groups(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Run union-find over the edges. ``labels`` maps each item to its group's lowest index."""
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
