"""A multiway tree over vectors that rules out whole subtrees by distance ranges.

Each inner node has a few split points, and a vector belongs to the nearest of
them.  For every split point the node keeps the least and greatest distance to
the vectors of each subtree.  A search for scores within a window asks for
distances within a ring around the query; by the triangle inequality a subtree
can hold none of them if its range misses the ring.  Scores are inner
products, so each subtree also keeps the range of its vectors' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

#: Distances are compared with this much room for rounding.
_SLACK = 1e-3


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``a`` to each row of ``b``."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Node:
    number: int
    points: np.ndarray
    #: For each split point, an inner node or the number of a leaf.
    children: list[Node | int]
    #: ``low[i, j]`` and ``high[i, j]``: range of the distances of split point i to the vectors below j.
    low: np.ndarray = field(init=False)
    high: np.ndarray = field(init=False)
    #: Range of the squared lengths of the vectors below each split point.
    short: np.ndarray = field(init=False)
    long: np.ndarray = field(init=False)

    def __post_init__(self):
        n = len(self.points)
        self.low, self.high = np.full((n, n), np.inf), np.full((n, n), -np.inf)
        self.short, self.long = np.full(n, np.inf), np.full(n, -np.inf)


class DistanceTree:
    """Built from a sample of vectors; the ranges are those of the vectors given to ``measure`` and ``put_ranges``."""

    def __init__(self, sample: np.ndarray, fanout: int = 8, leaf_size: int = 64):
        self.nodes: list[Node] = []
        self.n_leaves = 0
        self.root = self._build(np.asarray(sample, np.float64), fanout, leaf_size)

    def _build(self, sample: np.ndarray, fanout: int, leaf_size: int) -> Node | int:
        chosen, nearest = [0], distances(sample, sample[:1])[:, 0] if len(sample) else np.zeros(0)
        while len(sample) > leaf_size and len(chosen) < fanout and nearest.max() > 0:  # each next point lies far from all before
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, distances(sample, sample[chosen[-1:]])[:, 0])
        if len(chosen) < 2:
            self.n_leaves += 1
            return self.n_leaves - 1
        node = Node(len(self.nodes), sample[chosen], [])
        self.nodes.append(node)
        below = distances(sample, node.points).argmin(1)
        node.children = [self._build(sample[below == j], fanout, leaf_size) for j in range(len(chosen))]
        return node

    def _descend(self, vectors: np.ndarray) -> Iterator[tuple[Node, np.ndarray, np.ndarray, np.ndarray]]:
        """Each inner node with the rows that reach it, their distances to its split points and the subtree that they go to."""
        waiting = [(self.root, np.arange(len(vectors)))] if isinstance(self.root, Node) else []
        while waiting:
            node, rows = waiting.pop()
            if len(rows):
                far = distances(vectors[rows], node.points)
                below = far.argmin(1)
                yield node, rows, far, below
                waiting += [(child, rows[below == j]) for j, child in enumerate(node.children) if isinstance(child, Node)]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        out = np.zeros(len(vectors), np.int32)
        for node, rows, _, below in self._descend(vectors):
            leaf = np.array([-1 if isinstance(c, Node) else c for c in node.children])[below]
            out[rows[leaf >= 0]] = leaf[leaf >= 0]
        return out

    def measure(self, vectors: np.ndarray) -> None:
        """Widen the ranges so that they hold these vectors."""
        lengths = (vectors * vectors).sum(1)
        for node, rows, far, below in self._descend(vectors):
            for j in np.unique(below):
                own = far[below == j]
                node.low[:, j], node.high[:, j] = np.minimum(node.low[:, j], own.min(0)), np.maximum(node.high[:, j], own.max(0))
                size = lengths[rows[below == j]]
                node.short[j], node.long[j] = min(node.short[j], size.min()), max(node.long[j], size.max())

    def ranges(self) -> Iterator[tuple[int, int, int, float, float, float, float]]:
        """Ranges as rows ``(node, point, subtree, low, high, short, long)``, to be combined by their minima and maxima."""
        for node in self.nodes:
            for i, j in zip(*np.nonzero(node.high >= 0)):
                yield node.number, int(i), int(j), float(node.low[i, j]), float(node.high[i, j]), float(node.short[j]), float(node.long[j])

    def put_ranges(self, rows) -> None:
        for number, i, j, low, high, short, long in rows:
            node = self.nodes[number]
            node.low[i, j], node.high[i, j], node.short[j], node.long[j] = low, high, short, long

    def may_hold(self, queries: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """For each query and leaf, whether the leaf may hold a vector whose inner product with the query lies in the window."""
        out = np.zeros((len(queries), max(self.n_leaves, 1)), bool)
        if not isinstance(self.root, Node):
            out[:] = True
            return out
        lengths = (queries * queries).sum(1)
        waiting = [(self.root, np.arange(len(queries)))]
        while waiting:
            node, rows = waiting.pop()
            far = distances(queries[rows], node.points)
            for j, child in enumerate(node.children):
                if node.high[0, j] < 0:  # no vector ever came here
                    continue
                inner = np.sqrt(np.maximum(lengths[rows] + node.short[j] - 2 * most[rows], 0))
                outer = np.sqrt(np.maximum(lengths[rows] + node.long[j] - 2 * least[rows], -1).clip(0))
                nearest = np.maximum(far - node.high[:, j], node.low[:, j] - far).max(1)
                farthest = (far + node.high[:, j]).min(1)
                stay = rows[(nearest <= outer + _SLACK) & (farthest >= inner - _SLACK)]
                if not len(stay):
                    continue
                if isinstance(child, Node):
                    waiting.append((child, stay))
                else:
                    out[stay, child] = True
        return out
