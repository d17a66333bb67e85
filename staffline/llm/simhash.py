"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints within the radius agree on at least two of ``radius + 2`` blocks of bits, so only those
that share two blocks are compared. The comparison is bit-sliced: plane ``j`` holds bit ``j`` of 64
fingerprints in a word, a few logic operations add one bit's difference to 64 distances at a time,
and words whose distances all exceed the radius are left out of the remaining planes.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.components import connected_components
from staffline.llm.shared import checkpointed
from staffline.llm.words import slices, split_words, starts_of

#: Fingerprints compared in one task for one pair of blocks; larger groups are split.
GROUP_ROWS = 8192


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of shingles of each text and the XXH64 of each, seed 42, in one flat array."""
    counts, words = split_words(pc.ascii_lower(texts))
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = starts_of(counts)[:-1]
    first = np.repeat(starts, number) + np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    if len(words) >= size:
        joined = pc.binary_join_element_wise(*(words.slice(i, len(words) - size + 1) for i in range(size)), pa.scalar(" ", pa.large_string()))
        shingles = joined.take(pa.array(np.minimum(first, len(joined) - 1))).to_pylist()
    else:
        shingles = [""] * len(first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    for at, start, count in zip((np.cumsum(number) - number)[short].tolist(), starts[short].tolist(), counts[short].tolist()):
        shingles[at] = " ".join(words.slice(start, count).to_pylist())
    return number, np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(shingles))


def fingerprint_of(texts: pa.Array, size: int) -> np.ndarray:
    """Bit ``j`` is set where more than half of a text's shingle hashes have it set."""
    number, hashes = shingle_hashes(texts, size)
    out = np.zeros(len(number), np.uint64)
    full = np.flatnonzero(number)
    if len(full):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, starts_of(number)[:-1][full], axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * ones > number[full, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def fingerprints(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``key`` and ``fingerprint`` (long) of every row; a text without words has fingerprint 0."""

    def computed(batches):
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                values = fingerprint_of(part.column("text"), shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(values)], ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(computed, f"key {docs.schema[key].dataType.simpleString()}, fingerprint long")


def _planes(values: np.ndarray) -> np.ndarray:
    """64 rows of words: bit ``i`` of word ``w`` in row ``j`` is bit ``j`` of value ``64 w + i``."""
    padded = np.concatenate([values, np.zeros(-len(values) % 64, np.uint64)])
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def within_radius(left: np.ndarray, right: np.ndarray, wanted: np.ndarray, radius: int) -> np.ndarray:
    """For planes of equally many values: the lanes of ``wanted`` whose values differ in few bits."""
    size = radius.bit_length()
    spare = (1 << size) - 1 - radius  # counters start here and overflow just beyond the radius
    alive, near = np.arange(left.shape[1]), np.zeros_like(wanted)
    counters = [np.full(len(alive), 2**64 - 1 if spare >> i & 1 else 0, np.uint64) for i in range(size)]
    open_lanes = wanted.copy()
    for plane in range(64):
        carry = left[plane, alive] ^ right[plane, alive]
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        open_lanes &= ~carry
        if plane % 8 == 7:
            keep = np.flatnonzero(open_lanes)
            alive, open_lanes, counters = alive[keep], open_lanes[keep], [c[keep] for c in counters]
            if not len(alive):
                break
    near[alive] = open_lanes
    return near


def links_within(groups: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the near values of each group, without all its pairs.

    Equal groups are adjacent. Every value meets the one ``step`` places on, for growing steps; a
    near pair that is connected already gives no link.
    """
    root, left, right, step = np.arange(len(values)), [], [], 1
    last = np.flatnonzero(np.diff(groups, append=groups[-1:] + 1)) if len(groups) else np.zeros(0, np.int64)
    end = last[np.searchsorted(last, np.arange(len(values)))]
    rows = np.flatnonzero(end > np.arange(len(values)))
    while len(rows):
        lanes = np.full(-(-len(rows) // 64), 2**64 - 1, np.uint64)
        if len(rows) % 64:
            lanes[-1] = (1 << len(rows) % 64) - 1
        near = within_radius(_planes(values[rows]), _planes(values[rows + step]), lanes, radius)
        found = rows[np.unpackbits(near.view(np.uint8), bitorder="little")[: len(rows)].astype(bool)]
        new = found[root[found] != root[found + step]]
        for one, two in zip(new.tolist(), (new + step).tolist()):
            a, b = one, two
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(one)
                right.append(two)
        while len(new) and (root != root[root]).any():
            root = root[root]
        step += 1
        rows = rows[rows + step <= end[rows]]
    return np.array(left, np.int64), np.array(right, np.int64)


def near_links(distinct: DataFrame, radius: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``radius`` bits apart."""
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [(one | two) - ((one | two) >> 63 << 64) for one, two in combinations(blocks, 2)]
    keys = distinct.select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("pair", "shared"))
    # a group of many different fingerprints is split, and each two of its parts meet in one task
    large = keys.groupBy("pair", "shared").agg(F.count("*").alias("rows")).where(F.col("rows") > group_rows)
    large = large.select("pair", "shared", F.ceil(F.col("rows") / group_rows).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: x != own)
    meetings = F.transform(others, lambda x: F.least(x, own) * F.col("parts") + F.greatest(x, own))
    rows = keys.join(large, ["pair", "shared"], "left").select(
        "pair", "shared", "fingerprint", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(meetings)).alias("part")
    )

    def compared(batches):
        held: list[pa.RecordBatch] = []

        def links(table: pa.Table):
            columns = [table[name].to_numpy() for name in ("pair", "shared", "part")]
            new = np.zeros(table.num_rows, bool)
            for column in columns:
                new[1:] |= column[1:] != column[:-1]
            return np.cumsum(new), table["fingerprint"].to_numpy().view(np.uint64)

        def result(groups, values):
            a, b = links_within(groups, values, radius)
            return pa.RecordBatch.from_arrays([pa.array(values[a].view(np.int64)), pa.array(values[b].view(np.int64))], ["a", "b"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= 8 * group_rows:
                table = pa.Table.from_batches(held)
                groups, values = links(table)
                whole = int(np.searchsorted(groups, groups[-1]))  # the last group may go on
                if whole:
                    yield result(groups[:whole], values[:whole])
                held = table.slice(whole).to_batches()
        if held:
            yield result(*links(pa.Table.from_batches(held)))

    order = ["pair", "shared", "part"]
    return rows.repartition(*order).sortWithinPartitions(*order).mapInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component`` (smallest key reachable) of every row.

    Texts are linked where their fingerprints differ in at most ``radius`` bits. Null, empty and
    blank texts share fingerprint 0; repeated rows are all returned; a null key never names a
    component, which is null where no row of it has a key. Other columns are not read.
    """
    rows = checkpointed(fingerprints(docs, key=key, text=text, shingle=shingle))
    distinct = rows.groupBy("fingerprint").agg(F.min("key").alias("smallest"))
    groups = connected_components(near_links(distinct, radius)).select(F.col("node").alias("fingerprint"), "component")
    labelled = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("smallest").alias("first"))
    named = labelled.join(smallest, "component").select("fingerprint", F.col("first").alias("component"))
    return rows.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component")


def keep_one_of_each(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """The document with the smallest key of every group of near duplicates, all columns unchanged.

    A missing key comes first. Rows that share a key but not a text are different documents; of rows
    that share both, one stays.
    """
    name = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.crc32(text).alias("text_check"))
    rows = docs.select(F.struct("*").alias("document"), name.alias("name"), F.col(text).alias("text"))
    found = near_duplicates(rows, key="name", text="text", shingle=shingle, radius=radius)
    kept = found.select(F.col("component").alias("kept")).distinct()
    return rows.join(kept, rows["name"] == kept["kept"], "left_semi").dropDuplicates(["name"]).select("document.*")
