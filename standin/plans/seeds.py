"""Per-table seeds for recorded runs."""

from __future__ import annotations

import hashlib

from standin.model.dependencies import DependencyGraph


def derive_seed(*parts: int | str) -> int:
    """Derive a 31-bit seed from the first four bytes of the SHA-256 hash of the colon-joined parts."""
    digest = hashlib.sha256(":".join(map(str, parts)).encode()).digest()
    return int.from_bytes(digest[:4], "big") % 2**31


def table_seeds(global_seed: int, dependencies: DependencyGraph) -> dict[str, int]:
    """Derive each table's seed from the global seed, its load order index, its name and its first parent's seed."""
    seeds: dict[str, int] = {}
    for index, table in enumerate(dependencies.order):
        parent_seeds = [seeds[parent] for parent in dependencies.parents(table)[:1]]
        seeds[table] = derive_seed(global_seed, index, table, *parent_seeds)
    return seeds
