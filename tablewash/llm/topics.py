"""Groups of bounded size whose documents share their rarest terms.

Each document becomes a short vector: the sum of one fixed direction per term, the rarer the
term the longer. A tree of cluster centres is learnt from a sample; every document then goes
down the tree to the nearest centre, so documents with the same telling terms end in the same
group however many groups there are. Clusters that are too large are clustered again.
"""

from __future__ import annotations

import math

import numpy as np

DIMENSIONS = 256
# Documents the centres are learnt from: so many for each group, within these bounds.
SAMPLE_PER_GROUP, LEAST_SAMPLE, LARGEST_SAMPLE = 32, 20_000, 150_000
_BRANCHES = 64
_DEPTH = 10
_ROUNDS = 6


def sample_size(groups: float) -> int:
    return int(min(max(groups * SAMPLE_PER_GROUP, LEAST_SAMPLE), LARGEST_SAMPLE))


def distinct_terms(doc: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The terms of ``doc``, each once; ``seen`` has a flag for every term and comes back unset."""
    seen[doc] = True
    terms = np.flatnonzero(seen)
    seen[terms] = False
    return terms


def topic_vectors(docs: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """A unit vector for each document's distinct terms, weighted by ``idf``."""
    rng = np.random.default_rng(0)
    slot = rng.integers(0, DIMENSIONS, len(idf))
    weight = idf * rng.choice([-1.0, 1.0], len(idf))
    vectors, seen = np.zeros((len(docs), DIMENSIONS), np.float32), np.zeros(len(idf), bool)
    for row, doc in zip(vectors, docs):
        terms = distinct_terms(doc, seen)
        row[:] = np.bincount(slot[terms], weight[terms], DIMENSIONS)
    return _unit(vectors)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _centres(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` distinct centres that ``vectors`` gather around."""
    picked = vectors[np.linspace(0, len(vectors) - 1, min(4 * count, len(vectors))).astype(int)]
    _, first = np.unique(picked, axis=0, return_index=True)
    centres = picked[np.sort(first)[:count]]
    for _ in range(_ROUNDS):
        nearest = (vectors @ centres.T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        filled, at = np.unique(nearest[order], return_index=True)
        centres = centres.copy()
        centres[filled] = _unit(np.add.reduceat(vectors[order], at, axis=0))
    return centres


class TopicTree:
    """Cluster centres in levels; each end of the tree is a group or a range of groups.

    ``sizes`` are the sampled documents' shares of the whole, in the unit of ``limit``. Small
    neighbouring clusters share a group. Documents that no centre tells apart are dealt evenly
    over as many groups as they need.
    """

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray, limit: float):
        self.groups, self._room, self._limit = 0, 0.0, limit
        self._root = self._grow(vectors, sizes, 0)

    def _grow(self, vectors: np.ndarray, sizes: np.ndarray, depth: int) -> tuple:
        size = float(sizes.sum())
        if size > self._limit and depth < _DEPTH and len(vectors) > 1:
            centres = _centres(vectors, min(_BRANCHES, math.ceil(2 * size / self._limit)))
            nearest = (vectors @ centres.T).argmax(axis=1)
            filled = np.unique(nearest)
            if len(filled) > 1:
                return centres[filled], [self._grow(vectors[nearest == c], sizes[nearest == c], depth + 1) for c in filled]
        if size <= self._room:
            self._room -= size
            return self.groups - 1, 1
        first, parts = self.groups, max(1, math.ceil(size / self._limit))
        self.groups += parts
        self._room = self._limit - size
        return first, parts

    def group_of(self, vectors: np.ndarray, spread: np.ndarray) -> np.ndarray:
        """The group of each vector; ``spread`` are hashes that deal out what is alike."""
        found = np.zeros(len(vectors), np.int64)
        todo = [(self._root, np.arange(len(vectors)))]
        while todo:
            (head, below), rows = todo.pop()
            if isinstance(below, int):
                found[rows] = head + spread[rows] % below
            else:
                nearest = (vectors[rows] @ head.T).argmax(axis=1)
                todo += [(child, rows[nearest == i]) for i, child in enumerate(below) if (nearest == i).any()]
        return found
