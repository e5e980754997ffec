"""A ball tree over sparse vectors, searched best-first for the largest inner products.

A node covers a set of vectors by their centroid and a radius.  For a query q no
vector in the ball can exceed ``q . centroid + |q| * radius``, so a subtree whose
bound falls short of what a query already has is never opened.  As the vectors are
sparse, ``|q|`` needs only those terms of the query that some vector of the node has.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

LEAF = 32
# Above the relative error of sums of up to a million products in double precision.
_SLACK = 1e-9


@dataclass
class Rows:
    """Sparse vectors: row i holds ``terms`` and positive ``values`` from ``cuts[i]`` to ``cuts[i + 1]``; none is empty."""

    cuts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.cuts) - 1

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.cuts)[rows]
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.cuts[rows] - cuts[:-1], sizes) + np.arange(cuts[-1])
        return Rows(cuts, self.terms[at], self.values[at])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * dense[self.terms], self.cuts[:-1])

    def dense(self, row: int, width: int) -> np.ndarray:
        out, own = np.zeros(width), slice(self.cuts[row], self.cuts[row + 1])
        out[self.terms[own]] = self.values[own]
        return out


class BallTree:
    """The tree over ``rows`` scaled by ``scale``, with every query's bound at every node.

    ``queries`` are sparse vectors in the same scaled space.
    """

    def __init__(self, rows: Rows, scale: np.ndarray, queries: Rows) -> None:
        self.children: list[tuple[int, int] | None] = []
        self.members: list[np.ndarray] = []
        bounds = []
        squared = Rows(queries.cuts, queries.terms, queries.values**2)
        scaled = Rows(rows.cuts, rows.terms, rows.values * scale[rows.terms])
        waiting = [(np.arange(len(rows)), scaled, None)]
        while waiting:
            members, own, parent = waiting.pop()
            number = len(self.children)
            if parent is not None:
                self.children[parent] = (*(self.children[parent] or ()), number)
            squares = np.add.reduceat(own.values**2, own.cuts[:-1])
            centroid = np.bincount(own.terms, own.values, len(scale)) / len(own)
            # The slack keeps the radius from below what rounding may hide.
            reach = squares + centroid @ centroid
            away = reach - 2 * own.dot(centroid) + _SLACK * reach
            shared = np.sqrt(squared.dot((centroid > 0).astype(float)))
            bounds.append((queries.dot(centroid) + shared * np.sqrt(max(away.max(), 0))) * (1 + _SLACK))
            self.children.append(None)
            self.members.append(members if len(own) <= LEAF else members[:0])
            if len(own) > LEAF:
                # Halves along the line between two far points, so the depth stays logarithmic.
                first = own.dense(int(away.argmax()), len(scale))
                second = own.dense(int((squares - 2 * own.dot(first)).argmax()), len(scale))
                order = np.argsort(own.dot(first - second), kind="stable")
                for half in (order[: len(order) // 2], order[len(order) // 2 :]):
                    waiting.append((members[half], own.take(half), number))
        self.bounds = np.array(bounds)

    def leaves(self, query: int, enough):
        """Members of the leaves that may hold more than ``enough()``, the most promising first."""
        bounds = self.bounds[:, query]
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= enough():
            _, node = heapq.heappop(heap)
            if self.children[node] is None:
                yield self.members[node]
            else:
                for child in self.children[node]:
                    heapq.heappush(heap, (-bounds[child], child))
