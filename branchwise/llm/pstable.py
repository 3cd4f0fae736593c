"""LSH with p-stable projections (Datar et al., 2004) and multi-probe queries (Lv et al., 2007).

Inner product search is first reduced to Euclidean search: vectors are scaled into the unit ball and
lifted onto the unit sphere by an extra coordinate, and queries are normalised (Neyshabur and
Srebro, 2015). Each hash function quantises a Gaussian projection into slots, and a table's bucket
is a tuple of several slots.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

MAX_FUNCTIONS = 32
MAX_TABLES = 32
# Tuning starts with enough hash functions to leave about this many unrelated vectors per bucket.
BUCKET_ROWS = 64
# Slot width, as a multiple of the RMS distance between a query and its neighbours.
SLOT_WIDTH = 3.0
_MIN_DISTANCE = 0.02


@dataclass(frozen=True)
class HashTables:
    """``tables`` LSH tables of ``functions`` hash functions each, for norms up to ``radius``."""

    dimension: int
    radius: float
    tables: int
    functions: int = 0
    probes: int = 1
    width: float = 1.0
    first_table: int = 0

    def in_waves(self, size: int) -> list["HashTables"]:
        """Split the tables into batches of ``size``, preserving each table's buckets and probes."""
        batches = (
            self._table_numbers[i : i + size] for i in range(0, self.tables, size)
        )
        return [
            replace(self, tables=len(batch), first_table=batch[0]) for batch in batches
        ]

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        return self._keys(np.floor(self._positions(self._lifted(vectors))))

    def probed(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's probe sequence per table: its own bucket, then others by likelihood.

        A neighbour most likely lies just across the slot boundaries that the query is closest to.
        """
        slots, fractions = np.divmod(self._positions(self._on_equator(queries)), 1)
        key_deltas = np.where(fractions < 0.5, -1, 1) * self._random["multipliers"]
        boundary_order = np.argsort(-np.abs(fractions - 0.5), axis=2)
        sorted_deltas = np.take_along_axis(key_deltas, boundary_order, axis=2)
        return self._keys(slots)[:, :, None] + sorted_deltas @ self._perturbations.T

    def recalls(
        self, queries: np.ndarray, query_idx: np.ndarray, neighbours: np.ndarray
    ) -> np.ndarray:
        """Return the recall of the true ``neighbours`` at 1, 2, ... probes per table."""
        probed = self.probed(queries)
        buckets = self.buckets(neighbours)
        hits = (
            probed[query_idx, table] == buckets[:, table, None]
            for table in range(self.tables)
        )
        return np.maximum.accumulate(np.any(list(hits), axis=0), axis=1).mean(axis=0)

    def fitted(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        neighbours: np.ndarray,
        num_rows: int,
        target_recall: float,
        max_probes: int,
    ) -> "HashTables":
        """Return the most selective tables, with the fewest probes, that reach ``target_recall``.

        If even the least selective miss the target, double the table count, up to ``MAX_TABLES``.
        """
        diffs = self._on_equator(queries)[query_idx] - self._lifted(neighbours)
        rms_distance = max(
            math.sqrt(np.square(diffs).sum(axis=1).mean()), _MIN_DISTANCE
        )
        candidate = replace(
            self,
            functions=MAX_FUNCTIONS,
            probes=max_probes,
            width=SLOT_WIDTH * rms_distance,
        )
        slots = np.floor(candidate._positions(self._lifted(neighbours)))
        shuffled_slots = np.random.default_rng(0).permutation(slots)
        collision_rate = np.clip((slots == shuffled_slots).mean(), 0.01, 0.99)
        initial_functions = math.ceil(
            math.log(max(num_rows / BUCKET_ROWS, 2), 1 / collision_rate)
        )
        for num_functions in range(min(initial_functions, MAX_FUNCTIONS), 0, -1):
            candidate = replace(candidate, functions=num_functions)
            meets_target = (
                candidate.recalls(queries, query_idx, neighbours) >= target_recall
            )
            if meets_target.any():
                return replace(candidate, probes=int(meets_target.argmax()) + 1)
        if 2 * self.tables > MAX_TABLES:
            return candidate
        doubled = replace(self, tables=2 * self.tables)
        return doubled.fitted(
            queries, query_idx, neighbours, num_rows, target_recall, max_probes
        )

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )

    def _on_equator(self, queries: np.ndarray) -> np.ndarray:
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return np.pad(
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True), [(0, 0), (0, 1)]
        )

    def _positions(self, points: np.ndarray) -> np.ndarray:
        projected = np.tensordot(points, self._random["directions"], 1)
        return projected / self.width + self._random["offsets"]

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        return (
            slots.astype(np.int64) @ self._random["multipliers"]
            + self._random["table_keys"]
        )

    @property
    def _table_numbers(self) -> range:
        return range(self.first_table, self.first_table + self.tables)

    @cached_property
    def _random(self) -> dict[str, np.ndarray]:
        rngs = [np.random.default_rng(1 + table) for table in self._table_numbers]
        shape = (self.dimension + 1, self.functions)
        return {
            "directions": np.stack(
                [rng.standard_normal(shape) for rng in rngs], axis=1
            ),
            "offsets": np.stack([rng.random(self.functions) for rng in rngs]),
            "table_keys": np.array([rng.integers(1 << 63) for rng in rngs]),
            "multipliers": np.random.default_rng(0).integers(
                1 << 63, size=self.functions
            ),
        }

    @cached_property
    def _perturbations(self) -> np.ndarray:
        """Perturbation vectors, one per row, sorted by expected squared distance.

        Entries are 0 (same slot), 1 (cross the nearer boundary) or -1 (cross the farther one).
        Column ``j`` is for the hash function with the ``j``-th closest boundary.
        """
        num_functions = self.functions
        deltas = np.zeros((1, 0), np.int64)
        costs = np.zeros(1)
        for rank in range(1, num_functions + 1):
            near_cost = (
                rank * (rank + 1) / (4 * (num_functions + 1) * (num_functions + 2))
            )
            costs = np.add.outer(
                costs, [0, near_cost, 1 - rank / (num_functions + 1) + near_cost]
            ).ravel()
            best = np.argsort(costs, kind="stable")[: self.probes]
            deltas = np.column_stack(
                [deltas[best // 3], np.array([0, 1, -1])[best % 3]]
            )
            costs = costs[best]
        return deltas
