"""Personal data in texts, and the words that give it away.

Addresses, cards and phone numbers are found by their form. Words near them are judged by information
theory: the corpus tells how often a word occurs and how often it stands beside one protected value.
Where knowing the word supplies nearly all the information that the value itself carries, the word is
a span to generalise as well, wherever it occurs.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.phrases import run_hashes, word_hashes
from staffline.llm.shared import stored
from staffline.llm.words import WORD, slices, split_words, starts_of

KINDS = ("email", "ip", "card", "phone", "term")
SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W_]+")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_WORD = re.compile(WORD)
#: One in so many surroundings shows early which words are too common to reveal anything.  This only
#: saves searching for them: every other word is judged by all of its surroundings.
DRAWN = 32
#: Marks by hash for the words to search texts for, as many however many words there are.
SLOTS = 1 << 24


def _emails(text: str) -> list[tuple[int, int]]:
    """Matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, sought from each @ sign so
    that long words without one cost nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, domain.end()))
            free = domain.end()
        free = max(free, at + 1)
        at = text.find("@", free)
    return found


def _luhn(digits: str) -> bool:
    double = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (sum(map(int, digits[-1::-2])) + sum(double[int(d)] for d in digits[-2::-2])) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of personal data by form, by kind and then start, in code points."""
    spans = [("email", *span) for span in _emails(text)]
    for found in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in found.group().split(".")):
            spans.append(("ip", *found.span()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 13:
            digits = _NOT_DIGITS.sub("", found.group())
            if 13 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *found.span()))
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGITS.sub("", found.group())) <= 15:
                spans.append(("phone", *found.span()))
    return spans


def _surroundings(texts: pa.Array, near_words: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Number of words of each text, all words, and a hash of each with its neighbours on both sides."""
    counts, words = split_words(texts)
    # room between texts, so that no word has neighbours from another one
    places = np.arange(len(words)) + near_words * np.repeat(np.arange(1, len(counts) + 1), counts)
    spaced = np.zeros(len(words) + near_words * (len(counts) + 1), np.uint64)
    spaced[places] = word_hashes(words)
    return counts, words, run_hashes(spaced, 2 * near_words + 1)[places - near_words].view(np.int64)


def _terms(words: pa.Array, slots: np.ndarray | None = None) -> pa.Array:
    """The parts of each word between punctuation in lower case; with ``slots``, only those marked there."""
    coded = words.dictionary_encode()
    parts = [[t.lower() for t in _TERM.findall(w)] for w in coded.dictionary.to_pylist()]
    if slots is not None:
        parts = [[t for t in p if slots[zlib.crc32(t.encode()) % SLOTS]] for p in parts]
    return pa.array(parts, pa.list_(pa.string())).take(coded.indices)


def revealing_terms(texts: DataFrame, *, near_words: int = 8, disclosure: float = 0.9) -> DataFrame:
    """``text_id`` (hash of the text) and ``terms``: the revealing words of each text that has any.

    Words and values are counted in different surroundings: a word with ``near_words`` words on each
    side. Copies of a text or passage have the same ones and count once, and so does a word beside
    several values. Shares are of all words of the different texts. A word reveals a protected value if their pointwise mutual information reaches
    ``disclosure`` times the information content of the value. Values that occur once are judged too:
    half a surrounding in which the value is as likely as anywhere is added to those of each word, so
    that a few chance meetings prove less than many.
    """

    def judged(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                counts, words, around = _surroundings(part.column("text"), near_words)
                values, places = [], []
                for text, first in zip(part.column("text").to_pylist(), starts_of(counts).tolist()):
                    spans = base_spans(text or "")
                    begins = [m.start() for m in _WORD.finditer(text)] if spans else []
                    for kind, start, end in spans:
                        low = max(0, bisect_right(begins, start) - 1 - near_words)
                        high = min(len(begins), bisect_left(begins, end) + near_words)
                        places += range(first + low, first + high)
                        values += [f"{kind}:{text[start:end].lower()}"] * (high - low)
                drawn = np.flatnonzero(around.view(np.uint64) % np.uint64(DRAWN) == 0)
                places = np.concatenate((np.array(places, np.int64), drawn))
                columns = [pa.array(values + [None] * len(drawn), pa.string()), pa.array(around[places]), _terms(words.take(pa.array(places)))]
                # and a row for each text, with its number of words
                lengths = [pa.nulls(len(counts), pa.string()), part.column("text_id"), pa.nulls(len(counts), columns[2].type)]
                columns = [pa.concat_arrays(pair) for pair in zip(columns, lengths)]
                columns.append(pa.concat_arrays([pa.nulls(len(places), pa.int64()), pa.array(counts, pa.int64())]))
                yield pa.RecordBatch.from_arrays(columns, ["value", "around", "terms", "n_words"])

    identified = texts.where("text is not null").select("text", F.xxhash64("text").alias("text_id"))
    seen, _ = stored(identified.mapInArrow(judged, "value string, around long, terms array<string>, n_words long"), "surroundings")
    lengths = seen.where("n_words is not null").select("around", "n_words").distinct()
    total = F.lit(float(lengths.agg(F.sum("n_words")).first()[0] or 1))
    near = seen.where("value is not null").withColumn("value", F.xxhash64("value"))
    shares = near.select("value", "around").distinct().groupBy("value").agg((F.count("*") / total).alias("share")).where("share < 1")
    pairs = near.select("value", "around", F.explode("terms").alias("term")).distinct().groupBy("value", "term").agg(F.count("*").alias("together"))
    pairs = pairs.join(shares, "value")
    # for likely = (together + share / 2) / (most + 1 / 2), log2(likely / share) = disclosure * log2(1 / share):
    # a word with more surroundings tells too little
    most = (F.col("together") + F.col("share") / 2) / F.pow("share", F.lit(1 - disclosure)) - 0.5
    # words drop out here whose surroundings seen so far are too many already, before texts are searched
    known = seen.select("around", F.explode("terms").alias("term")).distinct().groupBy("term").agg(F.count("*").alias("known"))
    judged_terms = pairs.groupBy("term").agg(F.max(most).alias("most")).join(known, "term").where("known <= most")
    judged_terms, _ = stored(judged_terms.select("term", "most"), "terms")
    slots = np.zeros(SLOTS, bool)
    slots[judged_terms.select((F.crc32("term") % SLOTS).cast("int").alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    packed = np.packbits(slots)

    def occurrences(batches):
        marked = np.unpackbits(packed).astype(bool)
        for batch in batches:
            for part in slices(batch, "text"):
                counts, words, around = _surroundings(part.column("text"), near_words)
                terms = _terms(words, marked)
                places = pc.list_parent_indices(terms).to_numpy()
                ids = np.repeat(part.column("text_id").to_numpy(), counts)
                yield pa.RecordBatch.from_arrays([pa.array(ids[places]), pa.array(around[places]), terms.flatten()], ["text_id", "around", "term"])

    held, _ = stored(identified.mapInArrow(occurrences, "text_id long, around long, term string"), "occurrences")
    numbers = held.select("term", "around").distinct().groupBy("term").agg(F.count("*").alias("surroundings"))
    revealing = numbers.join(judged_terms, "term").where("surroundings <= most").select("term")
    return held.join(revealing, "term", "left_semi").groupBy("text_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def _all_spans(texts: pa.Array, terms: pa.Array) -> pa.Array:
    rows = []
    for text, revealing in zip(texts.to_pylist(), terms.to_pylist()):
        spans = base_spans(text or "")
        if revealing:
            wanted = set(revealing)
            found = [m.span() for m in _TERM.finditer(text) if m.group().lower() in wanted]
            # parts of a protected value are covered by it
            spans += [("term", a, b) for a, b in found if not any(start <= a and b <= end for _, start, end in spans)]
        rows.append(spans)
    counts = np.array([len(r) for r in rows], np.int64)
    flat = [span for row in rows for span in row]
    fields = [pa.array([s[0] for s in flat], pa.string()), *(pa.array([s[i] for s in flat], pa.int32()) for i in (1, 2))]
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.StructArray.from_arrays(fields, ["kind", "start", "end"])).cast(_SPAN)


def _with_spans(docs: DataFrame, text: str) -> DataFrame:
    """Every row as ``document``, with its ``text`` and the ``spans`` found in it."""
    rows = docs.select(F.struct("*").alias("document"), F.col(text).alias("text"))
    joined = rows.join(revealing_terms(rows.select("text")), F.xxhash64("text") == F.col("text_id"), "left")
    return joined.select("document", "text", F.arrow_udf(_all_spans, SPANS)(F.col("text"), F.col("terms")).alias("spans"))


def find_private(docs: DataFrame, *, text: str = "text", spans: str = "spans") -> DataFrame:
    """The documents with a column ``spans``: kind, start and end (exclusive) in code points.

    Spans are ordered by kind (email, ip, card, phone, term), then start. Null and empty texts have
    none; every row is kept, repeated ones too, an empty table stays empty, and a column already
    named like ``spans`` is replaced.
    """
    others = [F.col("document")[c].alias(c) for c in docs.columns if c != spans]
    return _with_spans(docs, text).select(*others, F.col("spans").alias(spans))


def generalised(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts with each span replaced by its kind in brackets; overlapping spans become one."""
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        if found:
            parts, at = [], 0
            for span in sorted(found, key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= at:
                    parts += [text[at : span["start"]], f"[{span['kind'].upper()}]"]
                at = max(at, span["end"])
            text = "".join(parts) + text[at:]
        out.append(text)
    return pa.array(out, pa.string())


def sanitise(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """The documents with personal data and revealing words generalised in their texts.

    Null and empty texts stay as they are, and so do all rows and all other columns.
    """
    clean = F.arrow_udf(generalised, "string")(F.col("text"), F.col("spans"))
    columns = [(clean if c == text else F.col("document")[c]).alias(c) for c in docs.columns]
    return _with_spans(docs, text).select(*columns)
