"""Quality rules for documents, applied as a cascade that stops at the first rule a document fails.

A short trial run over the first documents of every partition times each rule and counts what it
rejects. Rules then run in order of rejections for each second, each on what the ones before left
over, so cheap rules that reject much spare the others most of their work. The order changes the
time, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.words import slices, split_words, starts_of

#: Documents that each partition contributes to the trial run.
TRIAL_ROWS = 50
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Texts:
    """Some texts with their words, which are named by their place in a list of distinct ones."""

    def __init__(self, texts: pa.Array, counts: np.ndarray, names: np.ndarray, vocabulary: pa.Array):
        self.texts, self.counts, self.names, self.vocabulary = texts, counts, names, vocabulary

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        texts = texts.cast(pa.large_string()).fill_null("")
        counts, words = split_words(texts)
        return cls(texts, counts, *_named(words))

    def those(self, wanted: np.ndarray) -> "Texts":
        """The texts at which ``wanted`` is true."""
        return Texts(self.texts.filter(pa.array(wanted)), self.counts[wanted], self.names[np.repeat(wanted, self.counts)], self.vocabulary)

    def total(self, of_words: np.ndarray) -> np.ndarray:
        """Add up a number of each word over every text."""
        sums = np.append(0, np.cumsum(of_words, dtype=np.int64))
        starts = starts_of(self.counts)
        return sums[starts[1:]] - sums[starts[:-1]]

    def total_by_word(self, of_distinct: pa.Array) -> np.ndarray:
        """The same for a number that depends on the word alone."""
        return self.total(of_distinct.cast(pa.int64()).to_numpy(zero_copy_only=False)[self.names])

    def symbols(self, symbols: str) -> np.ndarray:
        return self.total_by_word(pc.count_substring_regex(self.vocabulary, symbols))


#: A rule says which of the texts it rejects.
Rule = Callable[[Texts], np.ndarray]


def _named(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary


def too_many_symbols(page: Texts) -> np.ndarray:
    """More than one symbol for ten words, as in markup, tables and broken encodings."""
    return 10 * page.symbols(r"[#*$%&|<>{}\\~^=]") > page.counts


def mostly_capitals(page: Texts) -> np.ndarray:
    """More than half of the words are written in capitals."""
    return 2 * page.total_by_word(pc.utf8_is_upper(page.vocabulary)) > page.counts


def few_real_words(page: Texts) -> np.ndarray:
    """Fewer than seven of ten words hold a letter."""
    return 10 * page.total_by_word(pc.match_substring_regex(page.vocabulary, r"\p{L}")) < 7 * page.counts


def strange_word_length(page: Texts) -> np.ndarray:
    """Words have fewer than two or more than fifteen characters on average."""
    characters = page.total_by_word(pc.utf8_length(page.vocabulary))
    return (characters < 2 * page.counts) | (characters > 15 * page.counts)


def stuttering(page: Texts) -> np.ndarray:
    """More than one of five words repeats the word before it."""
    same = np.append(False, page.names[1:] == page.names[:-1])[: len(page.names)]
    same[starts_of(page.counts)[:-1][page.counts > 0]] = False
    return 5 * page.total(same) > page.counts


def repeated_lines(page: Texts) -> np.ndarray:
    """At least three lines, and more than three of ten, repeat an earlier one."""
    lines, repeated = line_counts(page.texts)
    return (repeated >= 3) & (10 * repeated > 3 * lines)


RULES: tuple[Rule, ...] = (too_many_symbols, mostly_capitals, few_real_words, strange_word_length, stuttering, repeated_lines)


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word in each text, and how many of them equal an earlier one."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten()
    owner = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    full = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    owner = owner[full]
    names, distinct = _named(lines.filter(pa.array(full)))
    number = np.bincount(owner, minlength=len(texts))
    _, seen = _named(pa.array(owner * (len(distinct) + 1) + names))
    first = seen.to_numpy(zero_copy_only=False) // (len(distinct) + 1)
    return number, number - np.bincount(first, minlength=len(texts))


def repeated_window_words(page: Texts, window: int = 8) -> np.ndarray:
    """Words of each text inside windows of ``window`` words, a power of two, that the text holds more than once.

    A window can only repeat if both its halves do. So windows grow by doubling, and only those that
    repeat in their text go on.
    """
    owner = np.repeat(np.arange(len(page.counts)), page.counts)
    names, kinds, width = page.names, len(page.vocabulary) + 1, 1
    places = np.arange(len(names))
    while width < window:
        after = places + width
        after[after >= len(names)] = -1 if len(names) else 0
        joined = (after >= 0) & (names[places] >= 0) & (names[after] >= 0) & (owner[places] == owner[after])
        places = places[joined]
        pairs = names[places] * kinds + names[places + width]
        if width == 1:
            pairs += owner[places] * kinds**2  # later names differ between texts by themselves
        found, distinct = _named(pa.array(pairs))
        again = np.bincount(found, minlength=1)[found] > 1
        places = places[again]
        names = np.full(len(owner), -1)
        names[places] = found[again]
        kinds, width = len(distinct) + 1, 2 * width
    steps = np.bincount(places, minlength=len(owner) + 1) - np.bincount(places + window, minlength=len(owner) + 1)
    return page.total(np.cumsum(steps[:-1]) > 0)


def measure(page: Texts) -> dict[str, np.ndarray]:
    """The :data:`MEASURES` of every text."""
    values = (
        page.counts, page.total_by_word(pc.utf8_length(page.vocabulary)), page.symbols(r"[#*$%&|<>]"),
        line_counts(page.texts)[1], repeated_window_words(page),
    )
    return {name: value.astype(np.int64) for name, value in zip(MEASURES, values)}


def fails_base(measures: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than 20 words, or more than three of ten inside repeated windows."""
    return (measures["n_words"] < 20) | (100 * measures["n_repeat_words"] > 30 * measures["n_words"])


def plan_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> list[Rule]:
    """The rules by rejections for each second, as found in the trial run; ties keep their order."""

    def tried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page = Texts.of(batch.column("text").slice(0, TRIAL_ROWS))
            rows = []
            for place, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = int(rule(page).sum())
                rows.append((place, time.perf_counter() - began, rejected))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["rule", "seconds", "rejected"])
            return  # the first documents are enough

    trial = docs.select(F.col(text).alias("text")).mapInArrow(tried, "rule long, seconds double, rejected long")
    found = trial.groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("worth")).collect()
    worth = {row.rule: row.worth for row in found}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth.get(i, 0))]


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and verdict for every document: ``key``, the :data:`MEASURES`, ``base_failed``, ``kept``, ``rejected_by``.

    The measures cover whole texts. A document is kept if it passes the base rule and all ``rules``;
    ``rejected_by`` names the first rule of this run's order that it fails (``base`` comes first). A
    null text counts as empty, and empty texts fail the base rule. Repeated rows are judged each, and
    other columns are ignored.
    """
    order = plan_order(docs, rules, text)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                page = Texts.of(part.column("text"))
                measures = measure(page)
                failed = fails_base(measures)
                left, reason = ~failed, np.where(failed, "base", None)
                for rule in order:
                    if not left.any():
                        break
                    rejected = np.flatnonzero(left)[rule(page.those(left))]
                    reason[rejected], left[rejected] = rule.__name__, False
                columns = [part.column("key"), *map(pa.array, measures.values()), *map(pa.array, (failed, left)), pa.array(reason, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["key", *MEASURES, "base_failed", "kept", "rejected_by"])

    kind = docs.schema[key].dataType.simpleString()
    numbers = ", ".join(f"{name} long" for name in MEASURES)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = rows.mapInArrow(judged, f"key {kind}, {numbers}, base_failed boolean, kept boolean, rejected_by string")
    return found.withColumnRenamed("key", key)
