"""BK-trees over 64-bit fingerprints, many at once in flat arrays.

A tree's first fingerprint is its root; every other one hangs below a parent on the edge numbered by their
Hamming distance, one child per number. By the triangle inequality, a search with radius r that stands at
distance d from a node needs only the edges d - r to d + r.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


@dataclass(frozen=True)
class Forest:
    """``edges`` holds parent * 65 + distance of every node below a root, in order; ``children`` the nodes."""

    prints: np.ndarray
    roots: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def plant(cls, prints: np.ndarray, shards: np.ndarray) -> Forest:
        """One tree for each value of ``shards``; the fingerprints of a shard must differ."""
        _, first, shard = np.unique(shards, return_index=True, return_inverse=True)
        roots = first[shard]
        left = np.flatnonzero(roots != np.arange(len(prints)))
        parent, edges, children = roots[left], [], []
        while len(left):
            slot = parent * 65 + distance(prints[left], prints[parent])
            taken, at, which = np.unique(slot, return_index=True, return_inverse=True)
            edges.append(taken)
            children.append(left[at])
            parent = left[at][which]
            stay = parent != left
            left, parent = left[stay], parent[stay]
        edge = np.concatenate(edges) if edges else np.zeros(0, dtype=np.int64)
        order = np.argsort(edge)
        return cls(prints, roots, edge[order], (np.concatenate(children) if children else edge)[order])

    def links(self, radius: int, block: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of nodes of one tree within the radius, each once, the smaller index first."""
        found = [np.zeros((2, 0), dtype=np.int64)]
        for start in range(0, len(self.prints), block):
            query = np.arange(start, min(start + block, len(self.prints)))
            node = self.roots[query]
            while len(query):
                d = distance(self.prints[query], self.prints[node])
                near = (d <= radius) & (query < node)
                found.append(np.stack([query[near], node[near]]))
                low = np.searchsorted(self.edges, node * 65 + np.maximum(d - radius, 0))
                n = np.searchsorted(self.edges, node * 65 + np.minimum(d + radius, 64), side="right") - low
                query = np.repeat(query, n)
                node = self.children[np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
        pairs = np.concatenate(found, axis=1)
        return pairs[0], pairs[1]
