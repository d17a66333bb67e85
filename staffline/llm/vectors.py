"""Searching vectors shard by shard: what exact and approximate search share.

Candidates are dealt into shards of a fixed size by a hash. Every query goes to every shard, so the
work is the number of queries times the number of rows, as such a search asks for; a task holds the
index of one shard and lets the queries stream past it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.shared import checkpointed

#: An index of a shard: takes (queries, their ids, k, floors) and gives (query row, candidate id, score).
Search = Callable[[np.ndarray, np.ndarray, int, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(rows: DataFrame, key: str, vector: Column) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can take part in a search.

    Left out are rows without a key and vectors that are null, empty, or hold a null or non-finite
    component. A key that repeats takes part once, with the smallest of its vectors.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    found = rows.select(F.col(key).cast("long").alias("id"), vector.cast("array<double>").alias("vector"))
    found = found.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)
    return found.groupBy("id").agg(F.min("vector").alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def search_shards(candidates: DataFrame, queries: DataFrame, k: int, build: Callable[[np.ndarray, np.ndarray], Search]) -> DataFrame:
    """``query_id``, ``id`` and ``score`` of the best ``k`` in each shard that a query is sent to.

    ``candidates`` have (dim, shard, id, vector); ``queries`` also a ``floor``, a score that their
    results must reach.
    """
    rows = candidates.withColumn("floor", F.lit(None).cast("double")).withColumn("query", F.lit(0))
    rows = rows.unionByName(queries.withColumn("query", F.lit(1)))

    def found(batches):
        place, parts, index = None, [], None
        for batch in batches:
            labels = np.stack([batch.column(n).to_numpy() for n in ("dim", "shard", "query")], axis=1)
            cuts = np.flatnonzero((np.diff(labels, axis=0, prepend=labels[:1] - 1) != 0).any(axis=1)).tolist() + [len(labels)]
            for start, end in zip(cuts, cuts[1:]):
                part, (*here, query) = batch.slice(start, end - start), labels[start].tolist()
                if here != place:
                    place, parts, index = here, [], None
                ids, vectors = part.column("id").to_numpy(), _matrix(part.column("vector"))
                if not query:
                    parts.append((ids, vectors))
                elif parts or index:
                    if not index:
                        index = build(*map(np.concatenate, zip(*parts)))
                        parts = []
                    row, other, score = index(vectors, ids, k, part.column("floor").to_numpy(zero_copy_only=False))
                    yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(other), pa.array(score)], ["query_id", "id", "score"])

    order = ["dim", "shard"]
    dealt = rows.repartition(*order).sortWithinPartitions(*order, "query").select(*order, "query", "id", "vector", "floor")
    return dealt.mapInArrow(found, "query_id long, id long, score double")


def best_by_query(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their ``rank``, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(rows: DataFrame, is_query: Column, k: int, build: Callable[[np.ndarray, np.ndarray], Search], shard_rows: int) -> DataFrame:
    """The best ``k`` candidates of every query: ``query_id``, ``rank``, ``id`` and ``score``.

    ``rows`` come from :func:`usable`; vectors meet others of their length only, and never their own
    row. Each query first searches one shard; its ``k``-th score there is the floor in all others.
    """
    rows = checkpointed(rows)
    shards = max(1, -(-rows.count() // shard_rows))
    rows = rows.withColumn("dim", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    queries = rows.where(is_query)
    first = checkpointed(search_shards(rows, queries.withColumn("floor", F.lit(float("-inf"))), k, build))
    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    floored = queries.join(floors, queries["id"] == floors["query_id"], "left").drop("query_id")
    floored = floored.withColumn("floor", F.coalesce("floor", F.lit(float("-inf")))).withColumn("own", F.col("shard"))
    others = floored.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard != own").drop("own")
    return best_by_query(first.unionByName(search_shards(rows, others, k, build)), k)


def top_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, ties to the smaller id."""
    if len(ids) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]
