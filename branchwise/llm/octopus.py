"""Merkle tree operations for a single leaf partition, with Octopus multiproofs.

A node is identified by its level (0 for leaves) and its position in that level. Its digest is the
SHA-256 of its children's hex digests; the last node of a level may have a single child. Proofs of
neighbouring leaves overlap and contain many nodes that can be derived from the leaves themselves.
A multiproof (Aumasson and Endignoux, 2018) contains only the other required nodes, deduplicated.
"""

import hashlib
from collections.abc import Collection, Iterator, Mapping

import numpy as np
import pyarrow as pa

# The known digests of one tree level, keyed by position.
Level = dict[int, str]


def get_tree_height(width: int) -> int:
    """Return the number of levels above ``width`` leaves. A single leaf is its own root."""
    return (width - 1).bit_length()


def parents(level: Level) -> Level:
    """Compute the parent digests. ``level`` must include each node's sibling, if it has one."""
    parent_positions = {position >> 1 for position in level}
    return {
        pos: hashlib.sha256(
            (level[2 * pos] + level.get(2 * pos + 1, "")).encode()
        ).hexdigest()
        for pos in parent_positions
    }


def find_missing_nodes(
    positions: Collection[int], width: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(level, position)`` for the minimal set of nodes needed to prove these leaves."""
    known = set(positions)
    for level in range(get_tree_height(width)):
        siblings = {position ^ 1 for position in known} - known
        yield from (
            (level, sibling) for sibling in sorted(siblings) if sibling << level < width
        )
        known = {position >> 1 for position in known}


def derive_levels(
    leaves: Level, proof_nodes: Mapping[int, Level], width: int
) -> list[Level]:
    """Build all levels up to the root from the leaves and proof nodes, hashing each node once."""
    levels = [leaves]
    for level in range(get_tree_height(width)):
        levels[level] = levels[level] | proof_nodes.get(level, {})
        levels.append(parents(levels[level]))
    return levels


def iter_proof_steps(
    levels: list[Level], positions: np.ndarray
) -> Iterator[pa.StructArray]:
    """Yield each leaf's proof step per level: a nullable ``sibling`` and an ``on_left`` flag."""
    for level, digests in enumerate(levels[:-1]):
        nodes, inverse = np.unique(positions >> level, return_inverse=True)
        siblings = pa.array(
            [digests.get(node ^ 1) for node in nodes.tolist()], pa.string()
        )
        steps = pa.StructArray.from_arrays(
            [siblings, nodes % 2 == 1], ["sibling", "on_left"]
        )
        yield steps.take(inverse)
