"""Toxicity of texts from their nearest labelled examples by exact TF-IDF cosine.

Terms are words and their first letters, so that other endings of a word still count; only terms that
tell the labels apart are kept. Examples lie in an inverted index in blocks with the highest weight of
each term, which bounds a block's cosines: blocks are opened from the highest bound down until none
can hold a nearer example. Close examples vote more, and votes are read as probabilities by how often
the same votes were right among the examples themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.words import slices, split_words

#: Examples in a block of the index, and blocks opened together.
BLOCK, OPENED = 64, 8
RESULT = "struct<score: double, evidence: array<struct<example: string, similarity: double, toxic: boolean>>>"


def terms_of(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The terms of each word, with the word's place: its parts between punctuation in lower case,
    and the first 4, 5 and 6 letters of longer parts, marked with a star."""
    lists = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pN_]+")
    parts = lists.flatten()
    owners = np.repeat(np.arange(len(words)), np.diff(lists.offsets.to_numpy()))
    length = pc.utf8_length(parts).to_numpy(zero_copy_only=False)
    found, places = [parts.filter(pa.array(length > 0))], [owners[length > 0]]
    for size in (4, 5, 6):
        stems = pc.utf8_slice_codeunits(parts.filter(pa.array(length > size)), 0, size)
        found.append(pc.binary_join_element_wise(stems, pa.scalar("*", stems.type), pa.scalar("", stems.type)))
        places.append(owners[length > size])
    return np.concatenate(places), pa.concat_arrays(found)


def count_terms(texts: pa.Array, known: pa.Array | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Text, term and number of occurrences for every term of every text, and the terms by number.

    With ``known``, only those terms count and keep their numbers.
    """
    counts, words = split_words(texts)
    coded = words.dictionary_encode()
    owner, terms = terms_of(coded.dictionary)
    if known is None:
        named = terms.dictionary_encode()
        known, number = named.dictionary, named.indices.to_numpy()
    else:
        number = pc.index_in(terms, value_set=known).fill_null(-1).to_numpy()
        owner, number = owner[number >= 0], number[number >= 0]
    order = np.argsort(owner, kind="stable")
    number = number[order].astype(np.int64)
    each = np.bincount(owner, minlength=len(coded.dictionary))
    first = np.cumsum(each) - each
    places = coded.indices.to_numpy()
    telling = np.flatnonzero(each[places]) if len(owner) else np.zeros(0, np.int64)
    texts_of, places = np.repeat(np.arange(len(counts)), counts)[telling], places[telling]
    repeats = each[places]
    inside = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    size = max(len(known), 1)
    pairs, times = np.unique(np.repeat(texts_of, repeats) * size + number[np.repeat(first[places], repeats) + inside], return_counts=True)
    return pairs // size, pairs % size, times, known


def _association(a: np.ndarray, b: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """Log-likelihood ratio of a term's rows in toxic (``a``) and clean (``b``) examples."""
    part = lambda seen, expected: np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-12)), 0)
    share = (a + b) / (toxic + clean)
    return 2 * (part(a, toxic * share) + part(b, clean * share) + part(toxic - a, toxic * (1 - share)) + part(clean - b, clean * (1 - share)))


class Neighbours:
    """The examples in a block-max inverted index, and how their votes become a score."""

    def __init__(self, terms: list[str], idf: np.ndarray, base: float, k: int = 15):
        self.terms, self.idf, self.base, self.k = pa.array(terms, pa.large_string()), idf, base, k
        self.labels, self.names = np.zeros(0), []
        self.levels, self.rates = np.zeros(0), np.zeros(0)

    def weigh(self, times: np.ndarray, terms: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(times)) * self.idf[terms]
        return weights / np.sqrt((weights**2).sum())

    def fill(self, examples: list[tuple[str, bool, list[int], list[int]]]) -> None:
        """Index (name, toxic, terms, times) rows and measure how often votes are right among them."""
        if not examples:
            return
        self.names, self.labels = [e[0] for e in examples], np.array([e[1] for e in examples], float)
        vectors = [(np.array(t), self.weigh(np.array(n), np.array(t))) for _, _, t, n in examples]
        term = np.concatenate([t for t, _ in vectors])
        row = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        blocks = -(-len(vectors) // BLOCK)
        order = np.lexsort((row, term))
        self.rows, self.weights = row[order], np.concatenate([w for _, w in vectors])[order]
        self.starts = np.searchsorted(term[order] * blocks + self.rows // BLOCK, np.arange(len(self.idf) * blocks + 1))
        self.most = np.zeros((len(self.idf), blocks))
        np.maximum.at(self.most, (term[order], self.rows // BLOCK), self.weights)
        votes = np.array([self.vote(*self.nearest(t, w, skip=i)) for i, (t, w) in enumerate(vectors)])
        order = np.argsort(votes, kind="stable")
        groups = np.array_split(order, max(1, min(20, len(order) // 50)))
        self.levels = np.array([votes[g].mean() for g in groups])
        rates = np.array([(self.labels[g].sum() + self.base) / (len(g) + 1) for g in groups])
        self.rates = np.maximum.accumulate(rates)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the highest cosines above 0, and these cosines."""
        blocks = self.most.shape[1]
        bounds = weights @ self.most[terms]
        order = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]
        rows, best, floor = np.zeros(0, np.int64), np.zeros(0), 0.0
        for at in range(0, len(order), OPENED):
            if bounds[order[at]] * (1 + 1e-9) < floor:
                break
            lists = (terms[:, None] * blocks + order[at : at + OPENED]).ravel()
            starts, sizes = self.starts[lists], self.starts[lists + 1] - self.starts[lists]
            places = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            factors = np.repeat(np.repeat(weights, len(lists) // len(terms)), sizes)
            found = np.bincount(self.rows[places], factors * self.weights[places])
            if 0 <= skip < len(found):
                found[skip] = 0
            near = np.flatnonzero(found)
            rows, best = np.concatenate([rows, near]), np.concatenate([best, found[near]])
            top = np.lexsort((rows, -best))[: self.k]
            rows, best = rows[top], best[top]
            floor = best[-1] if len(best) == self.k else 0.0
        return rows, best

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic examples, weighted by 1 / distance; missing ones vote as all examples do."""
        weights = 1 / (1.05 - np.minimum(cosines, 1))
        missing = self.k - len(rows)
        return float((weights @ self.labels[rows] + missing * self.base) / (weights.sum() + missing))

    def score(self, texts: pa.Array) -> list[dict]:
        """``score`` and ``evidence`` of each text; one without a telling term has the base rate."""
        rows = [{"score": self.base, "evidence": []} for _ in range(len(texts))]
        if not self.names:
            return rows
        owner, term, times, _ = count_terms(texts, self.terms)
        cuts = np.flatnonzero(np.diff(owner, prepend=-1)).tolist() + [len(owner)]
        for start, end in zip(cuts, cuts[1:]):
            near, cosines = self.nearest(term[start:end], self.weigh(times[start:end], term[start:end]))
            rows[owner[start]] = {
                "score": float(np.interp(self.vote(near, cosines), self.levels, self.rates)),
                "evidence": [{"example": self.names[i], "similarity": c, "toxic": bool(self.labels[i])} for i, c in zip(near[:3].tolist(), cosines[:3].tolist())],
            }
        return rows


def fit(docs: DataFrame, labelled: DataFrame, *, text: str = "text", most_examples: int = 20_000, least_association: float = 16.0) -> Neighbours:
    """Learn from ``labelled`` rows (``name``, ``text``, ``toxic``) for the corpus ``docs``.

    About ``most_examples`` different labelled texts are used, picked by a hash; document frequencies
    come from all of ``docs``. Rows without a label are ignored. Without toxic examples every text
    scores the share of toxic ones, 0 if there are no labels.
    """
    labelled = labelled.where("toxic is not null").withColumn("pick", F.xxhash64(F.coalesce("text", F.lit(""))))
    share = most_examples / max(1, labelled.count())
    picked = labelled.where(F.pmod("pick", F.lit(1 << 30)) < int(min(share, 1.0) * (1 << 30))).dropDuplicates(["pick"]).persist()
    numbers = {bool(r["toxic"]): r["count"] for r in picked.groupBy(F.col("toxic").cast("boolean").alias("toxic")).count().collect()}
    toxic, clean = numbers.get(True, 0), numbers.get(False, 0)

    def counted(batches):
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                owner, term, _, names = count_terms(part.column("text"))
                marked = part.column("toxic").to_numpy(zero_copy_only=False)[owner] != 0
                a, b = np.bincount(term[marked], minlength=len(names)), np.bincount(term[~marked], minlength=len(names))
                yield pa.RecordBatch.from_arrays([names.cast(pa.string()), pa.array(a), pa.array(b)], ["term", "toxic", "clean"])

    terms = picked.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(counted, "term string, toxic long, clean long")
    terms = terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # a term in a handful of toxic examples and hardly any clean one is the least that can tell them apart
    telling = terms.where((F.col("toxic") >= 3) & (F.col("toxic") * max(clean, 1) > 5 * F.col("clean") * max(toxic, 1))).toPandas()
    telling = telling[_association(telling["toxic"].to_numpy(), telling["clean"].to_numpy(), toxic, clean) >= least_association] if len(telling) else telling
    names = sorted(telling["term"])
    known = pa.array(names, pa.large_string())

    def frequencies(batches):
        total, seen = np.zeros(len(names), np.int64), 0
        for batch in batches:
            for part in slices(batch, "text"):
                seen += part.num_rows
                total += np.bincount(count_terms(part.column("text"), known)[1], minlength=len(names))
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(names)), pa.int32()), pa.array([seen, *total.tolist()], pa.int64())], ["term", "texts"])

    def vectors(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                owner, term, times, _ = count_terms(part.column("text"), known)
                cuts = np.searchsorted(owner, np.arange(part.num_rows + 1))
                lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x.astype(np.int32))) for x in (term, times)]
                yield pa.RecordBatch.from_arrays([part.column("name"), part.column("toxic"), *lists], ["name", "toxic", "terms", "times"])

    frequency = np.zeros(len(names) + 1, np.int64)
    if names:
        for row in docs.select(F.col(text).alias("text")).mapInArrow(frequencies, "term int, texts long").groupBy("term").agg(F.sum("texts")).collect():
            frequency[row[0] + 1] = row[1]
    examples = picked.select(F.col("name").cast("string").alias("name"), F.col("toxic").cast("int").alias("toxic"), "text")
    rows = examples.mapInArrow(vectors, "name string, toxic int, terms array<int>, times array<int>").where(F.size("terms") > 0).orderBy("toxic", "name").collect() if names else []
    picked.unpersist()
    silent = toxic + clean - len(rows), toxic - sum(bool(r["toxic"]) for r in rows)
    base = silent[1] / silent[0] if silent[0] else toxic / max(1, toxic + clean)
    model = Neighbours(names, np.log((frequency[0] + 1) / (frequency[1:] + 0.5)), base)
    model.fill([(r["name"], bool(r["toxic"]), r["terms"], r["times"]) for r in rows])
    return model


def toxicity(model: Neighbours, text: Column) -> Column:
    """``score`` (0 to 1) and ``evidence`` (the three nearest examples) of a text column."""

    @F.arrow_udf(RESULT)
    def scored(texts: pa.Array) -> pa.Array:
        result = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.struct([("example", pa.string()), ("similarity", pa.float64()), ("toxic", pa.bool_())])))])
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array([row for part in slices(batch, "text") for row in model.score(part.column("text"))], result)

    return scored(text)
