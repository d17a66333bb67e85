"""Approximate nearest neighbours by a forest of hash prefixes for each shard.

A tree is a sorted array of long hash strings, one for each vector; the sides of random orthogonal
planes give the bits. A query descends to the longest prefix that it shares in every tree, then all
trees ascend together, a bit at a time, until the shared prefixes hold enough candidates.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.vectors import search, top_of, usable

BITS = 24


class PrefixForest:
    """A query looks at ``share`` of the shard's rows, counted in every tree, or at ``least`` rows if that is more."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, share: float, least: int):
        # one more component makes all vectors equally long, so that planes order them by inner product
        square = (vectors**2).sum(axis=1)
        self.planes = self._planes(vectors.shape[1] + 1, trees)
        codes = self._codes(np.column_stack([vectors, np.sqrt(square.max() - square)]))
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=1)
        self.ids, self.vectors = ids, vectors
        self.enough = trees * min(len(ids), max(least, int(share * len(ids))))

    @staticmethod
    def _planes(dim: int, trees: int) -> np.ndarray:
        random = np.random.default_rng(dim)
        sets = [np.linalg.qr(random.standard_normal((dim, dim)))[0] for _ in range(-(-trees * BITS // dim))]
        return np.concatenate(sets, axis=1)[:, : trees * BITS]

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors @ self.planes > 0).reshape(len(vectors), -1, BITS)
        return np.ascontiguousarray((bits @ (1 << np.arange(BITS)[::-1])).T)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = self._codes(np.column_stack([queries, np.zeros(len(queries))]))
        start, end = np.zeros_like(codes), np.zeros_like(codes)
        climbing = np.arange(len(queries))
        for free in range(BITS + 1):  # last bits of the prefix that may differ
            low = codes[:, climbing] >> free << free
            for tree, sorted_codes in enumerate(self.codes):
                start[tree, climbing] = np.searchsorted(sorted_codes, low[tree])
                end[tree, climbing] = np.searchsorted(sorted_codes, low[tree] + (1 << free))
            climbing = climbing[(end - start)[:, climbing].sum(axis=0) < self.enough]
            if not len(climbing):
                break
        rows, ids, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        for row, query in enumerate(queries):
            seen = np.zeros(len(self.ids), bool)
            for tree, order in enumerate(self.order):
                seen[order[start[tree, row] : end[tree, row]]] = True
            near = np.flatnonzero(seen)
            near = near[self.ids[near] != own[row]]
            score = self.vectors[near] @ query
            keep = score >= floors[row]
            near, score = near[keep], score[keep]
            top = top_of(self.ids[near], score, k)
            rows.append(np.full(len(top), row))
            ids.append(self.ids[near[top]])
            scores.append(score[top])
        return np.concatenate(rows), np.concatenate(ids), np.concatenate(scores)


def nearest(rows: DataFrame, is_query: Column, k: int, *, key: str = "vec_id", vector: str = "embedding", trees: int = 16, share: float = 0.1, shard_rows: int = 8192) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` (inner product) of near candidates of every query.

    Every row is indexed. In each shard a query looks at ``share`` of the rows, and at 20 for each
    result at least; a larger share costs time and finds more.
    Vectors of zeros take no part, nor do the rows that :func:`~staffline.llm.vectors.usable` leaves
    out. Ties go to the smaller id.
    """
    found = usable(rows, key, F.col(vector)).where(F.exists("vector", lambda x: x != 0))

    def forest(ids: np.ndarray, vectors: np.ndarray):
        return PrefixForest(ids, vectors, trees, share, 20 * k).search

    return search(found, is_query, k, forest, shard_rows)
