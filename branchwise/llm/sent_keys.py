"""Per-task cache of emitted segments: the map-side combine for substring deduplication.

A passage that is common in a corpus occurs in every batch of texts. With this cache, its keys are
shuffled a few times per task instead of once per batch. Evicting a key only shuffles a row that
could have been resolved locally, so the cache size never affects the result.
"""

import numpy as np

CACHE_SLOTS = 1 << 20

# A key seen more than once is never evicted. It is mixed once emitted with two different contents.
_FREE, _ONCE, _RECURRING, _MIXED = range(4)
_ENTRY_DTYPE = np.dtype(
    [("key", "i8"), ("content", "i8"), ("doc", "i8"), ("state", "i1")]
)


class EmittedKeyCache:
    """Direct-mapped cache from a key to its emitted content and that content's earliest document."""

    def __init__(self, slots: int = CACHE_SLOTS) -> None:
        self._table = np.zeros(slots, _ENTRY_DTYPE)

    def settle(
        self, keys: np.ndarray, content_hashes: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for duplicates of an earlier document's rows and other rows with a mixed key.

        The keys must be distinct. Updates the cache, assuming that rows in neither mask are
        emitted under their key.
        """
        slots = keys % len(self._table)
        cached = self._table[slots]
        is_hit = (cached["state"] != _FREE) & (cached["key"] == keys)
        has_same_content = is_hit & (cached["content"] == content_hashes)
        is_duplicate = has_same_content & (cached["doc"] < doc_ids)
        is_mixed = is_hit & (cached["state"] == _MIXED)

        states = np.select([has_same_content, is_hit], [_RECURRING, _MIXED], _ONCE)
        earliest_doc_ids = np.where(is_duplicate, cached["doc"], doc_ids)
        entries = np.rec.fromarrays(
            [keys, content_hashes, earliest_doc_ids, states], _ENTRY_DTYPE
        )
        for mask in (~is_hit & (cached["state"] <= _ONCE), is_hit & ~is_mixed):
            self._table[slots[mask]] = entries[mask]
        return is_duplicate, is_mixed & ~is_duplicate
