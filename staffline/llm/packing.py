"""Packing documents into token sequences of a fixed capacity, planned on the histogram of lengths.

Best fit is run over how often each length occurs, not over documents: the plan says how many pieces
of a length go into which range of sequences. It has a few rows for each possible length whatever
the size of the corpus. Pieces then take the planned slots by their rank among pieces of their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.shared import stored
from staffline.llm.tokens import encoder, with_end
from staffline.llm.words import slices, starts_of

PIECES = "{key}, piece int, start long, length int, ids_crc32 long, ids array<int>, task int, local_rank long"
PLAN = "length int, first_rank long, end_rank long, first_sequence long, at int, each int"


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, for ``counts[length]`` pieces of each length.

    Rows are (length, first rank, end rank, first sequence, place in the sequence, pieces for each
    sequence). Sequences with equal free space are kept as ranges, so a length needs few rows.
    """
    free: dict[int, list[tuple[int, int]]] = {capacity: []}
    spaces: list[int] = []
    plan, made = [], 0

    def keep(space: int, first: int, number: int) -> None:
        if space and number:
            if not free.setdefault(space, []):
                insort(spaces, space)
            free[space].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fit = bisect_left(spaces, length)
            if fit < len(spaces):
                space = spaces[fit]
                first, number = free[space].pop()
                if not free[space]:
                    spaces.pop(fit)
            else:
                space, first, number = capacity, made, -(-left // (capacity // length))
                made += number
            each = space // length
            full, rest = divmod(min(left, number * each), each)
            taken = full * each + rest
            plan.append((length, rank, rank + taken, first, capacity - space, each))
            keep(space - each * length, first, full)
            if rest:
                keep(space - rest * length, first + full, 1)
            keep(space, first + full + bool(rest), number - full - bool(rest))
            rank, left = rank + taken, left - taken
    return plan


def _cut(capacity: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, piece number, start and length of every piece; only the first may be short."""
    number = -(-counts // capacity)
    owner = np.repeat(np.arange(len(counts)), number)
    piece = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    head = counts - (number - 1) * capacity
    start = np.where(piece == 0, 0, head[owner] + (piece - 1) * capacity)
    return owner, piece, start, np.where(piece == 0, head[owner], capacity)


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, *, key: str = "doc_id", text: str = "text", with_ids: bool = True, remember: int = 2_000_000) -> DataFrame:
    """Cut documents into pieces of at most ``capacity`` token ids and place them in sequences.

    Returns the key, ``piece``, ``start``, ``length``, ``ids_crc32``, ``ids`` (unless ``with_ids`` is
    off), ``sequence_id`` and ``offset``. Every input row is packed: a null or empty text is its end
    id alone, repeated rows are packed each, a null key stays null. An empty table gives no rows;
    other columns are not read. Workers keep the ids of ``remember`` word forms, which costs memory.
    """
    fields = PIECES.format(key=f"`{key}` {docs.schema[key].dataType.simpleString()}")

    def pieces(batches):
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                counts, ids = with_end(*encoder(tokenizer, remember).encode(part.column("text")), end_id)
                owner, piece, start, length = _cut(capacity, counts)
                at = starts_of(length)
                ids = ids.astype("<u4")
                order = np.argsort(length, kind="stable")
                groups = np.bincount(length, minlength=capacity + 1)
                rank = np.empty(len(length), np.int64)
                rank[order] = np.arange(len(length)) - np.repeat(np.cumsum(groups) - groups, groups) + np.repeat(seen, groups)
                seen += groups
                raw = memoryview(ids).cast("B")
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                kept = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.view("<i4"))) if with_ids else pa.nulls(len(owner), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length, pa.int32()),
                     pa.array(crc, pa.int64()), kept, pa.array(np.full(len(owner), task, np.int32)), pa.array(rank)],
                    [key, "piece", "start", "length", "ids_crc32", "ids", "task", "local_rank"],
                )

    cut = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(pieces, fields)
    table, _ = stored(cut, "pieces")
    by_task = table.groupBy("task", "length").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.select("task", "length", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["rows"] for r in table.groupBy("length").agg(F.count("*").alias("rows")).collect()}
    plan = docs.sparkSession.createDataFrame(plan_slots(counts, capacity), PLAN)
    nth = F.col("rank") - F.col("first_rank")
    placed = (
        table.join(by_task, ["task", "length"])
        .withColumn("rank", F.col("before") + F.col("local_rank"))
        .join(F.broadcast(plan), "length")
        .where((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
    )
    return placed.select(
        key, "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", *["ids"] * with_ids,
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("at") + (nth % F.col("each")) * F.col("length")).cast("long").alias("offset"),
    )
