"""A multiway tree of vectors, each part around a split point, that tells which parts a search can skip.

Every node has some split points, and each vector below it belongs to the nearest one. The node also
holds, for each split point, the smallest and largest distance to the vectors of each sibling part. A search
for vectors at certain distances from a query compares these ranges with its own distance to the
split points: by the triangle inequality, a part whose range doesn't meet the search's ring can't hold any.

Scores are inner products. With one more component that gives all vectors the same length, and 0 there
for the queries, a larger score is a smaller distance, so a window of scores is a ring of distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

#: Split points of a node.
FANOUT = 8
#: Added to rings for rounding, as a share of the longest vector.
SLACK = 1e-6


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(axis=1)[:, None] + (points * points).sum(axis=1) - 2 * x @ points.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Node:
    points: np.ndarray
    children: list[int] = field(default_factory=list)  # a node's number, or -1 - leaf
    low: np.ndarray | None = None  # by split point and part
    high: np.ndarray | None = None


class SplitTree:
    """``sample`` gives the split points; a part is split on while it holds more than ``leaf_share`` of the sample."""

    def __init__(self, sample: np.ndarray, longest: float, leaf_share: float):
        self.longest = longest
        self.nodes: list[Node] = []
        self.paths: list[list[tuple[int, int]]] = []  # nodes and parts above each leaf
        self.root = self._grow(self.lift(sample), max(leaf_share * len(sample), 4 * FANOUT), [])

    def lift(self, x: np.ndarray) -> np.ndarray:
        """Vectors with the component that makes them all equally long."""
        x = x.astype(float)
        rest = np.sqrt(np.maximum(self.longest**2 - (x * x).sum(axis=1), 0))
        return np.hstack([x, rest[:, None]])

    def _grow(self, sample: np.ndarray, least: float, path: list[tuple[int, int]]) -> int:
        chosen = [0]
        if len(sample) > least:
            away = distances(sample, sample[:1])[:, 0]
            while len(chosen) < FANOUT and away.max() > self.longest * SLACK:  # the point farthest from those chosen
                chosen.append(int(away.argmax()))
                away = np.minimum(away, distances(sample, sample[chosen[-1:]])[:, 0])
        if len(chosen) == 1:
            self.paths.append(path)
            return -len(self.paths)
        at, node = len(self.nodes), Node(sample[chosen])
        self.nodes.append(node)
        nearest = distances(sample, node.points).argmin(axis=1)
        node.children = [self._grow(sample[nearest == k], least, [*path, (at, k)]) for k in range(len(chosen))]
        return at

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        x, at = self.lift(x), np.full(len(x), self.root)
        while (at >= 0).any():
            for number in np.unique(at[at >= 0]):
                rows = np.flatnonzero(at == number)
                node = self.nodes[number]
                at[rows] = np.array(node.children)[distances(x[rows], node.points).argmin(axis=1)]
        return -1 - at

    def ranges(self, slices: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int, int, float, float]]:
        """(node, split point, part, smallest, largest distance) for slices of vectors and their leaves."""
        found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for x, leaves in slices:
            x = self.lift(x)
            for leaf in np.unique(leaves):
                for at, part in self.paths[leaf]:
                    away = distances(x[leaves == leaf], self.nodes[at].points)
                    low, high = found.get((at, part), (np.inf, 0.0))
                    found[at, part] = np.minimum(low, away.min(axis=0)), np.maximum(high, away.max(axis=0))
        for (at, part), (low, high) in found.items():
            yield from ((at, k, part, float(a), float(b)) for k, (a, b) in enumerate(zip(low, high)))

    def set_ranges(self, rows: list[tuple[int, int, int, float, float]]) -> None:
        for node in self.nodes:
            size = len(node.points)
            node.low, node.high = np.full((size, size), np.inf), np.full((size, size), -np.inf)
        for at, k, part, low, high in rows:
            self.nodes[at].low[k, part], self.nodes[at].high[k, part] = low, high

    def visits(self, queries: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that may hold scores between ``lows`` and ``highs`` (by query and window), and for which query and window."""
        queries = queries.astype(float)
        squares = (queries * queries).sum(axis=1)[:, None] + self.longest**2
        nearest = np.sqrt(np.maximum(squares - 2 * highs, 0)) - SLACK * self.longest
        farthest = np.sqrt(np.maximum(squares - 2 * lows, 0)) + SLACK * self.longest
        lifted = np.hstack([queries, np.zeros((len(queries), 1))])
        open_parts = [(self.root, lows <= highs)]
        while open_parts:
            at, alive = open_parts.pop()
            if at < 0:
                yield -1 - at, alive
                continue
            node, away = self.nodes[at], distances(lifted, self.nodes[at].points)
            for part, child in enumerate(node.children):
                low, high = node.low[:, part], node.high[:, part]
                from_here = np.maximum(low - away, away - high).max(axis=1)[:, None]
                up_to = (away + high).min(axis=1)[:, None]
                left = alive & (from_here <= farthest) & (up_to >= nearest)
                if left.any():
                    open_parts.append((child, left))
