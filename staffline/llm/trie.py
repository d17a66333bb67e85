"""Prefixes that conversations share, as a trie in balanced parentheses.

Conversations with equal turns are counted together, and what is left is sorted, so that equal
prefixes stand side by side. Each partition of the sorted rows is a shard: its part of the trie is
one sequence of parentheses, a node opening before its children and closing after them. What a node
needs to know about its subtree then lies between its two parentheses:

* ranges of the running depth, with the minimum of each block and of blocks of blocks, find the
  closing parenthesis;
* the number of ``()`` pairs up to there is its number of leaves;
* running totals of members and words give the rest by one subtraction.

A path that runs through several shards, a spine, is merged by adding up their parts. Each shard
knows how much of its first and last path its neighbours share, so nothing counts twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.shared import checkpointed
from staffline.llm.words import WORD

DIGEST = 16
BLOCK = 32
#: Turns that a shard aims at; they take about 200 bytes each while it is worked on.
SHARD_TURNS = 500_000
#: The ids of equal conversations are joined in blocks of so many neighbouring numbers.
ID_BITS = 14
#: Up to so many nodes of spines are sent to every task; more are joined by a shuffle.
MOST_BROADCAST = 200_000


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, *, key: str = "conv_id") -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    ``turns`` has ``key`` (long), ``turn``, ``role`` and ``text``; a conversation's turns are ordered
    by ``turn``, a null one first, ties by role and then by a hash of the text. A null role or text
    counts as empty, and repeated rows are turns of their own. ``ids`` may name more conversations,
    which have no turns. Rows without a key are left out, other columns are ignored, and without
    conversations there are no nodes.

    A node's members are the conversations that start with its turns. Columns: ``conv_id`` (smallest
    member), ``depth``, ``parent_conv_id`` (null at the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes in its subtree, itself included), ``saved_tokens`` (words that
    need not be read again when members share their turns, summed over its subtree) and
    ``ends_sha256`` (of the ids of members that end here, ascending, joined by commas).
    """
    shards = checkpointed(_sorted_sequences(turns, ids, key))
    borders = _borders(shards)
    schema = (
        "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, spine boolean"
    )

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(_sequences(batches))
        if rows:
            yield from _nodes(rows, *borders[TaskContext.get().partitionId()])

    nodes = checkpointed(shards.mapInArrow(built, schema))
    columns = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    spines = nodes.where("spine").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in columns], F.max("ends_sha256").alias("ends_sha256")
    )
    spines = checkpointed(spines)
    whole = nodes.where(~F.col("spine")).unionByName(spines, allowMissingColumns=True)
    parents = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent"))
    if spines.count() <= MOST_BROADCAST:
        parents = F.broadcast(parents)
    nothing = F.sha2(F.lit(""), 256)
    return whole.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("_parent", "parent_conv_id").alias("parent_conv_id"), *columns,
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )


def _sorted_sequences(turns: DataFrame, ids: DataFrame | None, key: str) -> DataFrame:
    """Distinct sequences of turns in order: ``path`` (a digest for each turn), ``words``, and who has them.

    Members come in blocks of neighbouring ids, so a sequence that many conversations share is a few
    rows. Only digests are moved, not texts.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    words = F.regexp_count(text, F.lit(WORD))
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn", role.alias("role"), digest.alias("digest"), words.alias("words"))
    rows = turns.select(F.col(key).alias("id"), turn.alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(key).alias("id")), allowMissingColumns=True)
    ordered = F.array_sort(F.collect_list("turn"))
    whole = rows.where("id IS NOT NULL").groupBy("id").agg(ordered.alias("turns"))
    paths = whole.select(
        "id",
        F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), "")).alias("path"),
        F.transform("turns", lambda t: t["words"]).alias("words"),
    )
    blocks = paths.groupBy("path", "words", F.shiftright("id", ID_BITS).alias("block")).agg(
        F.array_sort(F.collect_list("id")).alias("ids")
    )
    members = blocks.select(
        "path", "words", "block", F.array_min("ids").alias("first"), F.size("ids").alias("n"), F.array_join("ids", ",").alias("ids")
    )
    members = checkpointed(members)
    total = members.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    shards = max(-(-total // SHARD_TURNS), int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return members.repartitionByRange(shards, "path").sortWithinPartitions("path", "block")


def _borders(shards: DataFrame) -> dict[int, tuple[int, int]]:
    """For each shard, how many nodes of its first path the shard before has too, and of its last the one after.

    A count includes the root. One row of two paths for each shard decides it, and two numbers for
    each shard return.
    """

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if len(batch):
                first = batch.column("path")[0].as_py() if first is None else first
                last = batch.column("path")[-1].as_py()
        if first is not None:
            place = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in ((place, pa.int32()), (first, pa.binary()), (last, pa.binary()))], ["shard", "first", "last"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [None if a is None else 1 + _common(a, b) for a, b in zip(batch.column("before").to_pylist(), batch.column("first").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("shard"), pa.array(counts, pa.int32())], ["shard", "shared"])

    paths = shards.select("path").mapInArrow(ends, "shard int, first binary, last binary")
    pairs = paths.select("shard", "first", F.lag("last").over(Window.orderBy("shard")).alias("before"))
    found = [(row.shard, row.shared or 0) for row in pairs.mapInArrow(shared, "shard int, shared int").orderBy("shard").collect()]
    after = [count for _, count in found[1:]] + [0]
    return {shard: (count, following) for (shard, count), following in zip(found, after)}


def _common(a: bytes, b: bytes) -> int:
    """Number of leading digests that two paths have in common."""
    size = min(len(a), len(b)) // DIGEST
    same = (np.frombuffer(a, "V16", size) == np.frombuffer(b, "V16", size)) if size else np.ones(0, bool)
    return size if same.all() else int(np.argmin(same))


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list[int], int, int, str]]:
    """Join the blocks of each sequence: path, words, number of members, smallest one, hash of all."""
    path = None
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("path", "words", "n", "first", "ids"))):
            if row[0] != path:
                if path is not None:
                    yield path, words, n, first, digest.hexdigest()
                path, words, n, first, ids = row
                digest = hashlib.sha256(ids.encode())
            else:
                n += row[2]
                digest.update(b"," + row[4].encode())
    if path is not None:
        yield path, words, n, first, digest.hexdigest()


class Excess:
    """Running depth of a sequence of parentheses, with minima over blocks and blocks of blocks."""

    def __init__(self, opens: np.ndarray):
        self.depth = np.cumsum(np.where(opens, 1, -1), dtype=np.int64)
        blocks = -(-len(opens) // BLOCK)
        self.leaves = 1 << max(0, blocks - 1).bit_length()
        padded = np.full(self.leaves * BLOCK, np.iinfo(np.int64).max)
        padded[: len(opens)] = self.depth
        self.rows = padded.reshape(-1, BLOCK)
        self.low = np.empty(2 * self.leaves, np.int64)
        self.low[self.leaves :] = self.rows.min(axis=1)
        level = self.leaves
        while level > 1:
            self.low[level // 2 : level] = self.low[level : 2 * level].reshape(-1, 2).min(axis=1)
            level //= 2
        self.low[0] = np.iinfo(np.int64).max

    def find_close(self, places: np.ndarray, run: int = 1 << 16) -> np.ndarray:
        """The closing parenthesis of each opening one: the next place that is less deep than it."""
        return np.concatenate([self._closes(places[i : i + run]) for i in range(0, len(places), run)] or [places])

    def _closes(self, places: np.ndarray) -> np.ndarray:
        goal = self.depth[places] - 1
        block, column = places // BLOCK, places % BLOCK
        near = (self.rows[block] <= goal[:, None]) & (np.arange(BLOCK) > column[:, None])
        found = np.where(near.any(axis=1), places - column + near.argmax(axis=1), -1)
        rest = np.flatnonzero(found < 0)
        node, least = block[rest] + self.leaves, goal[rest]
        climbing = np.ones(len(rest), bool)
        while climbing.any():  # up, until a right neighbour goes low enough
            right = (node % 2 == 0) & (self.low[np.minimum(node + 1, len(self.low) - 1)] <= least)
            node = np.where(climbing, np.where(right, node + 1, node // 2), node)
            climbing &= ~right
        while (node < self.leaves).any():  # down, to the first block that does
            inner = node < self.leaves
            left = np.where(inner, 2 * node, node)
            node = np.where(inner, left + (self.low[left] > least), node)
        block = node - self.leaves
        found[rest] = block * BLOCK + (self.rows[block] <= least[:, None]).argmax(axis=1)
        return found


def _nodes(rows: list[tuple[bytes, list[int], int, int, str]], before: int, after: int) -> Iterator[pa.RecordBatch]:
    """All nodes of a shard, in the order in which their parentheses open.

    The first path shares ``before`` nodes with the shard before, the last path ``after`` with the next.
    """
    paths, words, members, ids, hashes = zip(*rows)
    length = np.array([len(p) // DIGEST for p in paths]) + 1  # with the root
    common = np.array([0] + [1 + _common(a, b) for a, b in zip(paths, paths[1:])])
    fresh = length - common  # nodes that a path adds
    end = np.cumsum(fresh) - 1  # where it ends
    closing = np.append(length[:-1] - common[1:], length[-1])
    opens = np.repeat(np.tile([True, False], len(rows)), np.stack([fresh, closing], axis=1).ravel())
    places = np.flatnonzero(opens)
    size = (Excess(opens).find_close(places) - places + 1) // 2

    count = len(places)
    node = np.arange(count)
    row = np.repeat(np.arange(len(rows)), fresh)
    depth = node - (end - fresh + 1)[row] + common[row]
    last_words = np.concatenate([np.append(0, w)[c:] for w, c in zip(words, common)]).astype(np.int64)

    pairs = opens & ~np.append(opens[1:], False)
    if after == length[-1]:
        pairs[places[end[-1]]] = False  # the next shard goes on from there
    between = lambda values: np.append(0, np.cumsum(values))
    within = lambda totals: totals[node + size] - totals[node]
    own = np.zeros(count, np.int64)
    own[end] = members
    n_convs = within(between(own))
    first_seen = node >= before  # the first path's nodes come first
    saved = within(between((n_convs - first_seen) * last_words))
    leaves = within(between(pairs[places]))

    # the parent of a node is the last one before it that is one step less deep
    order = np.argsort(depth * count + node)
    keys = (depth * count + node)[order]
    parent = order[np.searchsorted(keys, (depth - 1) * count + node) - 1]
    parent[0] = 0
    children = np.bincount(parent[1:][first_seen[1:]], minlength=count)

    rows_within = np.stack([row, np.searchsorted(end, node + size - 1, side="right")], axis=1)
    smallest = np.minimum.reduceat(np.append(np.array(ids, np.int64), np.iinfo(np.int64).max), rows_within.ravel())[::2]

    spine = node < before
    at = end[-1]
    for step in range(length[-1], 0, -1):  # up the last path
        spine[at] |= step <= after
        at = parent[at]
    names: list[bytes | None] = [None] * count
    for i in np.flatnonzero(spine).tolist():
        names[i] = hashlib.md5(paths[row[i]][: depth[i] * DIGEST]).digest()
    ended = np.full(count, None, object)
    ended[end] = hashes
    parents = [names[p] if d else None for p, d in zip(parent.tolist(), depth.tolist())]
    known = np.ma.array(smallest[parent], mask=(depth == 0) | spine[parent])
    columns = [
        pa.array(names, pa.binary()), pa.array(parents, pa.binary()), pa.array(smallest), pa.array(depth),
        pa.array(known.data, mask=np.ma.getmaskarray(known)), pa.array(n_convs), pa.array(children), pa.array(leaves),
        pa.array(saved), pa.array(ended, pa.string()), pa.array(spine),
    ]
    fields = ["node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "spine"]
    yield pa.RecordBatch.from_arrays(columns, fields)
