"""Cover trees over unit vectors, and the dual traversal that finds all pairs within a distance.

Each level of a tree has half the radius of the one above.  A node's children
are centres that lie farther apart than the level's radius and cover all its
members within it, and the node's own centre is its first child's.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF = 16
_SLACK = 1e-7  # distances near 0 are this coarse; pairs as close to a bound get the exact comparison


@dataclass
class Node:
    centre: int
    members: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def distances(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The distance of every row of ``one`` from every row of ``two``, all of length 1."""
    return np.sqrt(np.maximum(2 - 2 * (one @ two.T), 0))


def searched_distance(cosine: float) -> float:
    """Unit vectors farther apart than this have a smaller cosine, whatever the rounding."""
    return float(np.sqrt(2 - 2 * cosine)) + _SLACK


def build(points: np.ndarray) -> Node:
    """The cover tree of the rows of ``points``, which have length 1."""
    members = np.arange(len(points))
    return _node(points, 0, members, distances(points[:1], points)[0], 1.0)


def _node(points: np.ndarray, centre: int, members: np.ndarray, far: np.ndarray, level: float) -> Node:
    node = Node(centre, members, float(far.max()))
    if len(members) <= LEAF or node.radius < 1e-7:
        return node
    while level >= node.radius:
        level /= 2
    left, to_next, next_centre = members, far, centre
    while len(left):
        near = to_next <= level
        near |= left == next_centre
        node.children.append(_node(points, next_centre, left[near], to_next[near], level / 2))
        left = left[~near]
        if len(left):
            next_centre = int(left[0])
            to_next = distances(points[next_centre:next_centre + 1], points[left])[0]
    return node


class PairFinder:
    """Counts each row's partners and keeps a spanning forest of the links, without listing the pairs."""

    def __init__(self, points: np.ndarray, weights: np.ndarray, cosine: float):
        self.points, self.weights, self.cosine = points, weights, cosine
        self.within = float(np.sqrt(2 - 2 * cosine))
        self.partners = np.zeros(len(points), np.int64)
        self.parent = np.arange(len(points))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return int(i)

    def join(self, rows: np.ndarray) -> None:
        roots = {self.root(int(i)) for i in rows}
        self.parent[list(roots)] = min(roots)

    def link_all(self, one: np.ndarray, two: np.ndarray) -> None:
        """Every row of ``one`` with every row of ``two``, or with each other if they are the same rows."""
        if one is two:
            self.partners[one] += self.weights[one].sum() - self.weights[one]
        else:
            self.partners[one] += self.weights[two].sum()
            self.partners[two] += self.weights[one].sum()
        self.join(np.concatenate([one, two]))

    def compare(self, one: np.ndarray, two: np.ndarray) -> None:
        """The exact comparison of two leaves."""
        linked = self.points[one] @ self.points[two].T >= self.cosine
        if one is two:
            np.fill_diagonal(linked, False)
        if not linked.any():
            return
        self.partners[one] += linked @ self.weights[two]
        if one is not two:
            self.partners[two] += linked.T @ self.weights[one]
        for i in np.flatnonzero(linked.any(1)):
            self.join(np.append(two[linked[i]], one[i]))

    def visit(self, one: Node, two: Node) -> None:
        """All links between two nodes whose bounds neither exclude nor include all pairs."""
        if not one.children and not two.children:
            self.compare(one.members, one.members if one is two else two.members)
            return
        first, second = one.children or [one], two.children or [two]
        apart = distances(self.points[[n.centre for n in first]], self.points[[n.centre for n in second]])
        reach = np.add.outer([n.radius for n in first], [n.radius for n in second])
        for i, j in np.argwhere(apart - reach <= self.within + _SLACK):
            if one is two and j < i:
                continue
            a, b = first[i], second[j]
            widest = 2 * a.radius if a is b else apart[i, j] + reach[i, j]
            if widest <= self.within - _SLACK:
                self.link_all(a.members, b.members)
            else:
                self.visit(a, b)
