"""Exact search for the largest inner products with a KD-tree for each shard."""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.vectors import search, top_of, usable

LEAF_ROWS = 128


class KdTree:
    """Median splits along the widest side; every node keeps the tight box of its rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.low, self.high, self.children, self.rows = [], [], [], []
        waiting = [(0, len(ids), None)]
        while waiting:
            start, end, parent = waiting.pop()
            node, part = len(self.low), vectors[order[start:end]]
            if parent is not None:
                self.children[parent].append(node)
            self.low.append(part.min(axis=0))
            self.high.append(part.max(axis=0))
            self.children.append([])
            self.rows.append((start, end))
            side = int(np.argmax(self.high[-1] - self.low[-1]))
            if end - start > LEAF_ROWS and self.high[-1][side] > self.low[-1][side]:
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(part[:, side], middle)]
                waiting += [(start, start + middle, node), (start + middle, end, node)]
        self.low, self.high = np.stack(self.low), np.stack(self.high)
        self.ids, self.vectors = ids[order], vectors[order]

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best-first: open the node whose box allows the highest score until none reaches the k-th."""
        rows, ids, scores = [], [], []
        for row, (query, floor) in enumerate(zip(queries, floors.tolist())):
            bounds = np.maximum(self.low * query, self.high * query).sum(axis=1)
            bounds += 1e-12 * np.abs(bounds) + 1e-300  # boxes and rows are summed in another order
            best_ids, best = np.zeros(0, np.int64), np.zeros(0)
            heap = [(-bounds[0], 0)]
            while heap and -heap[0][0] >= floor:
                _, node = heapq.heappop(heap)
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(heap, (-bounds[child], child))
                    continue
                start, end = self.rows[node]
                found = self.vectors[start:end] @ query
                near = np.flatnonzero((found >= floor) & (self.ids[start:end] != own[row]))
                if len(near):
                    best_ids = np.concatenate([best_ids, self.ids[start:end][near]])
                    best = np.concatenate([best, found[near]])
                    top = top_of(best_ids, best, k)
                    best_ids, best = best_ids[top], best[top]
                    if len(best) == k:
                        floor = max(floor, best[-1])
            rows.append(np.full(len(best), row))
            ids.append(best_ids)
            scores.append(best)
        return np.concatenate(rows).astype(np.int64), np.concatenate(ids), np.concatenate(scores)


def _tree(ids: np.ndarray, vectors: np.ndarray):
    return KdTree(ids, vectors).search


def exact_top_k(rows: DataFrame, is_query: Column, k: int, *, key: str = "vec_id", vector: Column | None = None, shard_rows: int = 8192) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the largest inner products of every query.

    ``is_query`` is a condition on ``id``. Scores are sums of doubles, so they are exact for whole
    numbers below 2**53. Ties go to the smaller id. :func:`~staffline.llm.vectors.usable` says which
    rows take part; a query without any candidate has no rows.
    """
    return search(usable(rows, key, F.col("embedding") if vector is None else vector), is_query, k, _tree, shard_rows)
