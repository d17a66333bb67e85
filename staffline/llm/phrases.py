"""Passages that occur more than once in a corpus, found and removed by phrase automata.

Every window of words has an anchor: the eight-word phrase in it with the smallest hash. Equal windows
have equal anchors, so only the surroundings of anchors that recur are compared. Tasks share them by
anchor; each confirms the passages that recur among its surroundings, compiles them into an
Aho-Corasick automaton over words and streams the surroundings through it to locate every occurrence.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.shared import checkpointed, discard, stored
from staffline.llm.words import slices, split_words, starts_of

PHRASE = 8
#: Words of surroundings whose passages go into one automaton.
SHARD_WORDS = 1_500_000


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word."""
    coded = words.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return hashes[coded.indices.to_numpy()]


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, from runs of half the length."""
    if size == 1:
        return words
    half = run_hashes(words, size // 2)
    runs = half[: len(words) - size // 2 * 2 + 1] * np.uint64(0x9E3779B97F4A7C15) ^ (half[size // 2 :] >> np.uint64(29)) + half[size // 2 :]
    if size % 2:
        runs = runs[: len(words) - size + 1] * np.uint64(0xD6E8FEB86659FD93) ^ words[size - 1 :]
    return runs


def anchors_of(counts: np.ndarray, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and phrase hash of anchors for all windows, and whether the phrase is close by again."""
    if len(hashes) < window:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, bool))
    phrases = run_hashes(hashes, PHRASE)
    span = window - PHRASE + 1
    least, reach = phrases, 1
    while reach < span:  # the smallest phrase of twice as many places, until a window is covered
        step = min(reach, span - reach)
        least, reach = np.minimum(least[: len(least) - step], least[step:]), reach + step
    starts = starts_of(counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(len(least))
    first = first[first + window <= starts[1:][owner[: len(least)]]]
    order = np.lexsort((np.arange(len(phrases)), phrases))
    group = np.concatenate(([0], np.cumsum(np.diff(phrases[order]) != 0)))
    size = len(phrases) + 1
    known = group * size + order
    kind = np.searchsorted(phrases[order][np.flatnonzero(np.diff(group, prepend=-1))], least[first]) * size
    # any place of the smallest phrase will do; text that repeats itself has many, so windows that
    # share a multiple of the span take the same one where they can
    shared = np.searchsorted(known, kind + -(-first // span) * span)
    place = order[np.minimum(shared, len(order) - 1)]
    usable = (shared < len(order)) & (known[np.minimum(shared, len(order) - 1)] < kind + first + span)
    found = np.where(usable, place, order[np.searchsorted(known, kind + first)])
    found = np.unique(found)
    again = np.zeros(len(phrases) + 1, bool)
    close = (np.diff(group) == 0) & (np.diff(order) < window)
    again[order[:-1][close]] = again[order[1:][close]] = True
    return owner[found], found - starts[owner[found]], phrases[found], again[found]


def _repeats(groups: np.ndarray, windows: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each window also occurs at another place under the same anchor."""
    order = np.lexsort((places[:, 1], places[:, 0], windows, groups))
    same = (groups[order][1:] == groups[order][:-1]) & (windows[order][1:] == windows[order][:-1])
    run = np.concatenate(([0], np.cumsum(~same)))
    moved = same & (places[order][1:] != places[order][:-1]).any(axis=1)
    several = np.bincount(run[1:], weights=moved, minlength=run[-1] + 1) > 0
    out = np.empty(len(order), bool)
    out[order] = several[run]
    return out


def locate(anchor: np.ndarray, text: np.ndarray, start: np.ndarray, around: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and end of every occurrence of a recurring passage in the surroundings."""
    counts, words = split_words(around)
    codes = words.dictionary_encode().indices.to_numpy()
    begins = starts_of(counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    windows = run_hashes(word_hashes(words), window) if len(words) >= window else np.zeros(0, np.uint64)
    at = np.arange(len(windows))
    at = at[at + window <= begins[1:][owner[: len(windows)]]]
    row = owner[at]
    places = np.column_stack([text[row], start[row] + at - begins[row]])
    at = at[_repeats(anchor[row], windows[at], places)] if len(at) else at
    # neighbouring windows of one text form a passage
    new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(owner[at], prepend=-1) != 0))
    ends = np.concatenate((new[1:], [len(at)]))[: len(new)] - 1
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for first, last in zip(at[new].tolist(), at[ends].tolist()):
        passage = tuple(codes[first : last + window].tolist())
        automaton.add_word(passage, len(passage))
    found = []
    if len(automaton):
        automaton.make_automaton()
        for row in np.unique(owner[at]).tolist():
            first, end = begins[row], begins[row + 1]
            covered = 0
            spans = sorted((last + 1 - size, last + 1) for last, size in automaton.iter(tuple(codes[first:end].tolist())))
            for left, right in spans:
                if right > covered:
                    found.append((row, left, right))
                    covered = right
    spans = np.array(found, np.int64).reshape(-1, 3)
    return text[spans[:, 0]], start[spans[:, 0]] + spans[:, 1], start[spans[:, 0]] + spans[:, 2]


def repeated_spans(rows: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """``text_id`` and ``spans`` (first word, end) of the passages in different texts, or twice in one.

    ``texts`` are (text_id, text, key); ``rows`` are the same, dealt out by ``text_id``. Equal texts
    count as one here.
    """

    def anchored(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                counts, words = split_words(part.column("text"))
                owner, place, phrase, again = anchors_of(counts, word_hashes(words), window)
                yield pa.RecordBatch.from_arrays([part.column("text_id").take(pa.array(owner)), pa.array(place, pa.int32()), pa.array(phrase.view(np.int64)), pa.array(again)], ["text_id", "place", "anchor", "again"])

    anchors, scratch = stored(texts.select("text_id", "text").mapInArrow(anchored, "text_id long, place int, anchor long, again boolean"), "anchors")
    # a phrase recurs if two of its places differ; one mixed number for each place keeps this a hash aggregate
    place = F.xxhash64("text_id", "place")
    recurring = anchors.groupBy("anchor").agg(F.min(place).alias("one"), F.max(place).alias("other"), F.max("again").alias("again")).where("one != other or again")
    places = anchors.join(recurring.select("anchor"), "anchor", "left_semi").groupBy("text_id").agg(F.collect_set("place").alias("places"))
    numbers = texts.groupBy("text_id").agg(F.min("key").alias("least"))
    places = checkpointed(places.join(numbers, "text_id"))
    discard(rows.sparkSession, scratch)

    def surroundings(batches):
        for batch in batches:
            for part in slices(batch.filter(batch.column("places").is_valid()), "text"):
                counts, words = split_words(part.column("text"))
                lists = part.column("places")
                place = lists.flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
                begins, hashes = starts_of(counts), word_hashes(words)
                phrase = run_hashes(hashes, PHRASE)[begins[row] + place] if len(row) else np.zeros(0, np.uint64)
                first = np.maximum(place - (window - PHRASE), 0)
                size = np.minimum(place + window, counts[row]) - first
                inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                taken = words.take(pa.array(np.repeat(begins[row] + first, size) + inside))
                around = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(starts_of(size)), taken), pa.scalar(" ", pa.large_string()))
                yield pa.RecordBatch.from_arrays([pa.array(phrase.view(np.int64)), part.column("text_id").take(pa.array(row)), pa.array(first, pa.int32()), around.cast(pa.string())], ["anchor", "text_id", "start", "around"])

    # of equal texts one row gives the surroundings; a filter would change how the join deals the texts out
    joined = rows.join(places, "text_id").select("text_id", "text", F.when(F.col("key").eqNullSafe(F.col("least")), F.col("places")).alias("places"))
    around = joined.mapInArrow(surroundings, "anchor long, text_id long, start int, around string")

    def located(batches):
        def result(table: pa.Table):
            columns = [table[name].to_numpy() for name in ("anchor", "text_id", "start")]
            found = locate(*columns, table["around"].combine_chunks(), window)
            return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1], pa.int32()), pa.array(found[2], pa.int32())], ["text_id", "first", "end"])

        held, words = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                held.append(batch.slice(at, 4096))
                words += held[-1].num_rows * (2 * window - PHRASE)
                if words >= SHARD_WORDS:
                    table = pa.Table.from_batches(held)
                    anchor = table["anchor"].to_numpy()
                    whole = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
                    if whole:
                        yield result(table.slice(0, whole))
                        held = table.slice(whole).to_batches()
                        words = (table.num_rows - whole) * (2 * window - PHRASE)
        if held:
            yield result(pa.Table.from_batches(held))

    spans = around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(located, "text_id long, first int, end int")
    return spans.groupBy("text_id").agg(F.collect_set(F.struct("first", "end")).alias("spans"))


def _without(texts: pa.Array, copied: pa.Array, spans: pa.Array, least: pa.Array) -> pa.Array:
    """Number of words and removed words, and the kept words, of every text."""
    counts, words = split_words(texts)
    begins = starts_of(counts)
    change = np.zeros(len(words) + 1, np.int64)
    lists = pc.list_value_length(spans).fill_null(0).to_numpy()
    flat = spans.flatten()
    row = np.repeat(np.arange(len(lists)), lists)
    np.add.at(change, begins[row] + flat.field("first").to_numpy(), 1)
    np.add.at(change, begins[row] + flat.field("end").to_numpy(), -1)
    whole = np.flatnonzero(copied.to_numpy(zero_copy_only=False) & (counts >= least.to_numpy()))
    np.add.at(change, begins[whole], 1)
    np.add.at(change, begins[whole + 1], -1)
    keep = np.cumsum(change[:-1]) == 0
    ends = starts_of(keep)[begins]
    kept = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), words.filter(pa.array(keep))), pa.scalar(" ", pa.large_string()))
    return pa.StructArray.from_arrays([pa.array(counts.astype(np.int64)), pa.array(counts - np.diff(ends)), kept.cast(pa.string())], ["n_words", "n_removed", "kept"])


def remove_repeated(docs: DataFrame, *, key: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept`` text of every row.

    A word is removed if a run of ``window`` words that covers it also starts anywhere else, in the
    same text or another. Kept words are joined by one space. Null and empty texts have no words;
    repeated rows count as copies of each other; null keys are kept. Other columns are not read.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = rows.withColumn("text_id", F.xxhash64("text"))
    copies = checkpointed(texts.groupBy("text_id").agg(F.count("*").alias("rows")).where("rows > 1"))
    rows = texts.repartition("text_id")
    spans = repeated_spans(rows, texts, window)
    removed = F.arrow_udf(_without, "struct<n_words: long, n_removed: long, kept: string>")
    found = rows.join(spans.join(copies, "text_id", "full"), "text_id", "left")
    found = found.select("key", removed("text", F.col("rows").isNotNull(), "spans", F.lit(window)).alias("found"))
    return found.select(F.col("key").alias(key), "found.*")
