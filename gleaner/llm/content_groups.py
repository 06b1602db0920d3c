"""Groups of bounded size that hold lexically related documents.

Every document has a sketch: its BM25 token weights, projected on random
directions, so that documents with many telling tokens in common point the
same way. A tree of cuts, each between the two centres of a group, is learned
from a sample and leads every document to a leaf. Small leaves that are next
to each other share a group; a leaf of copies too large for one group is dealt
to several.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from .worker_memory import remembered

#: BM25's usual saturation and length constants.
K1, B = 1.2, 0.75
#: Length of a sketch.
DIRECTIONS = 128


@dataclass(frozen=True)
class TokenWeights:
    """BM25 weights under the document frequencies and the mean length of a whole table.

    A token of a single document relates it to no other and weighs nothing.
    """

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(cls, frequency: np.ndarray, documents: int, tokens: int) -> TokenWeights:
        idf = np.log1p((documents - frequency + 0.5) / (frequency + 0.5))
        return cls(np.where(frequency > 1, idf, 0.0), max(1.0, tokens / max(1, documents)))

    def weigh(self, terms: np.ndarray, count: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return self.idf[terms] * count * (K1 + 1) / (count + K1 * (1 - B + B * length / self.mean_length))


def _directions(size: int) -> np.ndarray:
    return remembered(("directions", size),
                      lambda: np.random.default_rng(11).standard_normal((size, DIRECTIONS), np.float32))


def sketch(docs: list[np.ndarray], weights: TokenWeights) -> np.ndarray:
    """One row of length 1 per document, given as token ids; all zero if it shares no token."""
    directions = _directions(len(weights.idf))
    out = np.zeros((len(docs), DIRECTIONS), np.float32)
    for k, ids in enumerate(docs):
        terms, count = np.unique(ids, return_counts=True)
        out[k] = weights.weigh(terms, count, len(ids)).astype(np.float32) @ directions[terms]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)


def _cut(points: np.ndarray) -> tuple[np.ndarray, float] | None:
    """A direction and the place on it that parts the points between two centres; None if they are all equal.

    Where it can be, each side has a tenth of the points or more, so that the tree stays shallow.
    """
    one = points[((points - points.mean(axis=0)) ** 2).sum(axis=1).argmax()]
    two = points[((points - one) ** 2).sum(axis=1).argmax()]
    for _ in range(8):
        right = points @ (two - one) > (two - one) @ (one + two) / 2
        if right.all() or not right.any():
            return None
        one, two = points[~right].mean(axis=0), points[right].mean(axis=0)
    along = two - one
    at = points @ along
    middle = along @ (one + two) / 2
    for place in (np.clip(middle, *np.quantile(at, (0.1, 0.9))), middle):
        right = at > place
        if right.any() and not right.all():
            return along, float((at[~right].max() + at[right].min()) / 2)
    return None


@dataclass(frozen=True)
class ContentGroups:
    """The tree's cuts, and for each node that is a leaf its first group and the number of groups it is dealt to."""

    along: np.ndarray
    place: np.ndarray
    below: np.ndarray  # the two nodes below each node; a leaf has itself
    first: np.ndarray
    parts: np.ndarray

    @property
    def count(self) -> int:
        return int((self.first + self.parts).max())

    @classmethod
    def learn(cls, points: np.ndarray, sizes: np.ndarray, most: float) -> ContentGroups:
        """Cut the sample ``points`` until no group's ``sizes`` add up to more than ``most``."""
        along, place, below, leaves = [], [], [], []

        def node() -> int:
            along.append(np.zeros(DIRECTIONS, np.float32))
            place.append(0.0)
            below.append((len(below), len(below)))
            return len(below) - 1

        open_nodes = [(node(), np.arange(len(points)))]
        while open_nodes:
            at, own = open_nodes.pop()
            cut = _cut(points[own]) if sizes[own].sum() > most and len(own) > 1 else None
            if cut is None:
                leaves.append(at)
                continue
            along[at], place[at] = cut
            right = points[own] @ cut[0] > cut[1]
            below[at] = (node(), node())
            open_nodes += [(below[at][1], own[right]), (below[at][0], own[~right])]
        tree = cls(np.array(along, np.float32), np.array(place), np.array(below),
                   np.zeros(len(below), np.int64), np.ones(len(below), np.int64))
        held = np.bincount(tree.leaf(points), sizes, len(below))
        group, filled = 0, 0.0
        for at in leaves:  # from left to right
            if filled and filled + held[at] > most:
                group, filled = group + 1, 0.0
            tree.first[at], tree.parts[at] = group, max(1, np.ceil(held[at] / most))
            group, filled = group + tree.parts[at] - 1, filled + held[at]
        return tree

    def leaf(self, points: np.ndarray) -> np.ndarray:
        at = np.zeros(len(points), np.int64)
        moving = np.arange(len(points))
        while len(moving):
            node = at[moving]
            right = np.einsum("ij,ij->i", points[moving], self.along[node]) > self.place[node]
            at[moving] = self.below[node, right.astype(int)]
            moving = moving[at[moving] != node]
        return at

    def of(self, points: np.ndarray, deal: np.ndarray) -> np.ndarray:
        """The group of each sketch; ``deal`` holds any whole numbers, which spread the copies of a large leaf."""
        leaf = self.leaf(points)
        return self.first[leaf] + deal % self.parts[leaf]
