"""A cover tree that finds the points with the highest inner products with a query, exactly.

One more coordinate lifts every point to the length of the longest one, so that a higher inner product means a
smaller distance from the query. Each node covers its points by balls of half its radius, whose centers lie
further apart than that. A node's radius bounds the inner products of all points below it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def cover(points: np.ndarray, radius: float, block: int = 256) -> np.ndarray:
    """For each point the place of a center within about ``radius``; centers are points and cover themselves."""
    owner = np.full(len(points), -1)
    while len(left := np.flatnonzero(owner < 0)):
        head = left[:block]
        near = distances(points[head], points[head]) <= radius
        free, centers = np.ones(len(head), dtype=bool), []
        for i, place in enumerate(head):
            if free[i]:
                centers.append(place)
                free &= ~near[i]
        apart = distances(points[left], points[centers])
        first = apart.argmin(1)
        inside = apart[np.arange(len(left)), first] <= radius
        owner[left[inside]] = np.array(centers)[first[inside]]
        owner[centers] = centers
    return owner


@dataclass(frozen=True)
class CoverTree:
    """Nodes in flat arrays: centers, radii, points (``order[start:end]``) and children (from ``first`` to before ``last``)."""

    points: np.ndarray
    lift: float
    order: np.ndarray
    center: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, leaf: int = 16) -> CoverTree:
        """The tree of whole-numbered ``points``; nodes of at most ``leaf`` points or without extent aren't split."""
        flat = points.astype(float)
        squares = (flat**2).sum(1)
        lifted = np.column_stack([flat, np.sqrt(squares.max() - squares)])
        order = np.arange(len(points))
        nodes = [[0, np.linalg.norm(lifted - lifted[0], axis=1).max(), 0, len(points), 0, 0]]
        at = 0
        while at < len(nodes):
            _, radius, start, end, _, _ = nodes[at]
            if radius > 0 and end - start > leaf:
                own = order[start:end]
                owner = own[cover(lifted[own], radius / 2)]
                by = np.argsort(owner, kind="stable")
                order[start:end], owner = own[by], owner[by]
                apart = np.linalg.norm(lifted[order[start:end]] - lifted[owner], axis=1)
                cuts = np.flatnonzero(np.diff(owner, prepend=-1))
                nodes[at][4:] = len(nodes), len(nodes) + len(cuts)
                nodes += map(list, zip(owner[cuts].tolist(), np.maximum.reduceat(apart, cuts).tolist(), (start + cuts).tolist(),
                                       (start + np.append(cuts[1:], len(own))).tolist(), [0] * len(cuts), [0] * len(cuts),
                                       strict=True))
            at += 1
        center, radius, *rest = (np.array(x) for x in zip(*nodes, strict=True))
        return cls(points, squares.max(), order, flat[center], radius, *rest)

    def bounds(self, query: np.ndarray, nodes: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """The least and the highest inner product with ``query`` that points of each node can have."""
        square = query @ query
        product, radius = self.center[nodes] @ query, self.radius[nodes]
        apart = np.sqrt(np.maximum(square + self.lift - 2 * product, 0))
        within = np.minimum(radius, apart)
        slack = 1 + 1e-9 * (square + self.lift)
        return product - apart * radius - radius**2 / 2 - slack, product + apart * within - within**2 / 2 + slack

    def highest(self, query: np.ndarray, count: int, allowed: np.ndarray, ids: np.ndarray,
                windows: tuple[tuple[float, float], ...] = ((-np.inf, np.inf),)) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window, places and inner products of the ``count`` highest allowed points in it, ties by smaller id."""
        top = slice(self.first[0], self.last[0]) if self.last[0] else slice(0, 1)
        nodes, (least, most) = np.arange(top.start, top.stop), self.bounds(query.astype(float), top)
        return [self.descend(query, count, allowed, ids, low, high, nodes[least <= high], np.minimum(most, high)[least <= high])
                for low, high in windows]

    def descend(self, query: np.ndarray, count: int, allowed: np.ndarray, ids: np.ndarray, low: float, high: float,
                node: np.ndarray, reach: np.ndarray, at_once: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """The nodes that may hold the highest products are opened first, ``at_once`` at a time.

        Nodes outside the window, or below the last of ``count`` points found, stay closed.
        """
        flat = query.astype(float)
        found, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        node, reach = node[reach >= low], reach[reach >= low]
        while len(node):
            order = np.argpartition(-reach, at_once) if len(node) > at_once else np.arange(len(node))
            chosen, node, reach = node[order[:at_once]], node[order[at_once:]], reach[order[at_once:]]
            inner = self.last[chosen] > 0
            if not inner.all():
                leaves = chosen[~inner]
                points = self.order[ranges(self.start[leaves], self.end[leaves])]
                points = points[allowed[points]]
                product = self.points[points] @ query
                fits = (product >= low) & (product <= high)
                found, scores = np.append(found, points[fits]), np.append(scores, product[fits])
                best = np.lexsort((ids[found], -scores))[:count]
                found, scores = found[best], scores[best]
            if inner.any():
                children = ranges(self.first[chosen[inner]], self.last[chosen[inner]])
                least, most = self.bounds(flat, children)
                node = np.append(node, children[least <= high])
                reach = np.append(reach, np.minimum(most, high)[least <= high])
            needed = max(low, scores[-1]) if len(scores) == count else low
            node, reach = node[reach >= needed], reach[reach >= needed]
        return found, scores


def ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges from ``start`` to before ``end``, one after another."""
    size = end - start
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
