"""Brute-force Merkle tree reference that stores levels as lists and builds each proof separately."""

from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


class ManifestEntry(NamedTuple):
    row: tuple
    leaf: str
    subroot: str
    root: str
    proof: list[tuple[str | None, bool]]


def digest(*parts):
    return sha256("".join(filter(None, parts)).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_tree_levels(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        levels.append(nodes)
    return levels


def build_proof(index, levels):
    proof = []
    for nodes in levels[:-1]:
        sibling_index = index - 1 if index % 2 else index + 1
        proof.append(
            (
                nodes[sibling_index] if sibling_index < len(nodes) else None,
                sibling_index < index,
            )
        )
        index //= 2
    return proof


def compute_root_from_proof(node, proof):
    for sibling, is_left_sibling in proof:
        node = digest(sibling, node) if is_left_sibling else digest(node, sibling)
    return node


def build_manifest_entries(rows):
    """Yield a manifest entry with an inclusion proof for each row. Rows must follow ``SCHEMA``."""

    def language_key(row):
        return row[2] is not None, (row[2] or "").encode()

    def sort_key(row):
        return language_key(row), row[0] is not None, row[0] or 0, leaf_of(row)

    groups = [
        list(group) for _, group in groupby(sorted(rows, key=sort_key), language_key)
    ]
    subtrees = [build_tree_levels(list(map(leaf_of, group))) for group in groups]
    top_tree = build_tree_levels([subtree[-1][0] for subtree in subtrees])
    for group_index, (group, subtree) in enumerate(zip(groups, subtrees, strict=True)):
        for leaf_index, row in enumerate(group):
            proof = build_proof(leaf_index, subtree) + build_proof(
                group_index, top_tree
            )
            yield ManifestEntry(
                row, leaf_of(row), subtree[-1][0], top_tree[-1][0], proof
            )
