"""Exact threshold pairs of unit vectors by traversing two cover trees at once."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF_POINTS = 256
#: A node whose points need more centres than this at half its radius stays a leaf.
MOST_CHILDREN = 32
TILE = 1024
ROUNDING = 1e-7
SINGLE_ROUNDING = 1e-4


@dataclass
class Node:
    """Points within ``radius`` of ``center``; the children cover them with at most half the radius of the level."""

    center: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def build(vectors: np.ndarray, points: np.ndarray | None = None, level: float = 2.0) -> Node:
    """Nested levels: at each, every point joins the first centre within the level's radius."""
    points = np.arange(len(vectors)) if points is None else points
    center = vectors[points[0]]
    away = np.sqrt(np.maximum(0, 2 - 2 * (vectors[points] @ center)))
    node = Node(center, float(away.max()), points)
    while len(points) > LEAF_POINTS and level > 1e-3:
        level /= 2
        if level > node.radius:
            continue
        groups, rest = [], points
        while len(rest) and len(groups) < MOST_CHILDREN:
            near = vectors[rest] @ vectors[rest[0]] >= 1 - level * level / 2
            near[0] = True
            groups.append(rest[near])
            rest = rest[~near]
        if not len(rest):
            node.children = [build(vectors, group, level) for group in groups]
        break
    return node


class Links:
    """For each vector how many weighted others it is linked with, and the smallest id it has reached.

    ``merged`` has rows of two ids that the same vector reached in different
    blocks: they belong together, though only the smaller one stays in ``least``.
    """

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        self.ids, self.weights = ids, weights
        self.count = np.zeros(len(ids), np.int64)
        self.least = ids.copy()
        self.merged = [np.zeros((0, 2), np.int64)]

    def reach(self, places: np.ndarray, labels: np.ndarray) -> None:
        """The vectors at ``places`` also reach the ids ``labels``."""
        before = self.least[places]
        pairs = np.stack([np.maximum(before, labels), np.minimum(before, labels)], 1)
        self.least[places] = pairs[:, 1]
        again = (before != labels) & (before != self.ids[places])
        if again.any():
            self.merged.append(np.unique(pairs[again], axis=0))


def record(linked: np.ndarray, a: Links, rows: np.ndarray, b: Links, columns: np.ndarray, once: bool) -> None:
    """Add a block of links; labels spread until each connected part of the block knows its smallest id."""
    a.count[rows] += linked @ b.weights[columns]
    if not once:
        b.count[columns] += a.weights[rows] @ linked
    some_rows, some_columns = linked.any(1), linked.any(0)
    linked, rows, columns = linked[some_rows][:, some_columns], rows[some_rows], columns[some_columns]
    top = np.iinfo(np.int64).max
    labels = np.minimum(a.least[rows], np.where(linked, b.least[columns], top).min(1))
    while True:
        other = np.minimum(b.least[columns], np.where(linked, labels[:, None], top).min(0))
        again = np.minimum(labels, np.where(linked, other, top).min(1))
        if (again == labels).all():
            break
        labels = again
    a.reach(rows, labels)
    b.reach(columns, other)


def join(left: np.ndarray, a: Links, right: np.ndarray, b: Links, cosine: float) -> None:
    """Record all pairs of ``left`` and ``right`` with at least this cosine.

    With the same object as ``a`` and ``b``, pairs within one set are recorded, no vector with itself.
    """
    once = a is b
    reach = np.sqrt(2 - 2 * cosine)
    low_left, low_right = left.astype(np.float32), right.astype(np.float32)
    trees = [(build(left), build(right))]
    while trees:
        x, y = trees.pop()
        apart = np.sqrt(max(0.0, 2 - 2 * float(x.center @ y.center)))
        if apart - x.radius - y.radius > reach + ROUNDING:
            continue
        if x.children and (not y.children or x.radius >= y.radius):
            trees += [(child, y) for child in x.children]
        elif y.children:
            trees += [(x, child) for child in y.children]
        else:
            for i in range(0, len(x.points), TILE):
                rows = x.points[i:i + TILE]
                for j in range(0, len(y.points), TILE):
                    columns = y.points[j:j + TILE]
                    rough = low_left[rows] @ low_right[columns].T
                    if once:
                        rough[a.ids[rows][:, None] == b.ids[columns]] = -1
                    if rough.max() < cosine - SINGLE_ROUNDING:
                        continue
                    linked = left[rows] @ right[columns].T >= cosine
                    if once:
                        linked &= a.ids[rows][:, None] != b.ids[columns]
                    if linked.any():
                        record(linked, a, rows, b, columns, once)
