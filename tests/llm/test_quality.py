"""Quality measures against plain counting, and the cascade against all rules at once."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from staffline.llm import quality

COLUMNS = "doc_id long, text string"


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


@pytest.mark.parametrize("seed", range(2))
def test_measures_match_plain_counts(spark, seed):
    draw = random.Random(seed)
    pieces = ["a", "b", "é", "#x", "<b>", "\n", " \t", " ", "a b a b a b a b a b a", "x\ny\nx"]
    texts = [None, "", " \n ", "one"] + ["".join(draw.choice(pieces) + draw.choice([" ", " ", "\n"]) for _ in range(draw.choice([3, 30, 200]))) for _ in range(80)]
    texts += ["word " * 30_000, texts[-1], texts[-1]]
    rows = [(i, t) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, COLUMNS)).collect()}
    for i, text in rows:
        counts = tuple(found[i][1:6])
        assert counts == plain(text)
        assert found[i].base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        page = quality.Texts.of(pa.array([text], pa.string()))
        assert found[i].kept == (not found[i].base_failed and not any(rule(page)[0] for rule in quality.RULES))
        assert found[i].kept == (found[i].rejected_by is None)


def test_rules_reject_junk_and_leave_prose(spark):
    # sentences made up for the test
    prose = " ".join(f"The {a} {b} walked {i} miles home and told {i} people." for i, (a, b) in enumerate(zip("old sad tall calm wise".split() * 3, "baker clerk judge nurse pilot miner".split() * 3)))
    junk = {
        "too_many_symbols": prose.replace(" ", "### "),
        "mostly_capitals": prose.upper(),
        "few_real_words": " ".join(str(i * 7919) for i in range(100)),
        "stuttering": " ".join(f"{w} {w} {w}" for w in dict.fromkeys(prose.split())),
        "repeated_lines": "\n".join(f"{s}.\nMore" for s in prose.split(".")[:-1]),
        "strange_word_length": " ".join("abcdefgh" * 3 + str(i) for i in range(50)),
    }
    rows = [(0, prose)] + [(i, text) for i, text in enumerate(junk.values(), 1)]
    found = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found[0].kept
    assert {name: found[i].rejected_by for i, name in enumerate(junk, 1)} == {name: name for name in junk}


def test_cheap_strict_rules_come_first(spark):
    def slow(page):
        sum(range(200_000))
        return np.ones(len(page.counts), bool)

    def idle(page):
        return np.zeros(len(page.counts), bool)

    def strict(page):
        return np.ones(len(page.counts), bool)

    docs = spark.createDataFrame([(i, "some text") for i in range(20)], COLUMNS)
    assert quality.plan_order(docs, (idle, slow, strict)) == [strict, slow, idle]


def test_odd_tables(spark):
    assert quality.judge(spark.createDataFrame([], COLUMNS)).collect() == []
    clashing = spark.createDataFrame([(1, None, 5, True)], COLUMNS + ", key int, kept boolean")
    assert quality.judge(clashing).first().rejected_by == "base"
