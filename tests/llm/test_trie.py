"""The trie of shared prefixes against one built from dictionaries."""

import hashlib
import random
import re

import numpy as np
import pytest

from staffline.llm import trie

COLUMNS = "conv_id long, turn long, role string, text string"


def plain(rows, ids=()):
    """Every node of the trie, worked out member by member."""
    turns = {i: [] for i in ids}
    for conv, turn, role, text in rows:
        turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(t[2:] for t in sorted(found)) for conv, found in turns.items()}
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    saved = {p: (len(m) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0 for p, m in members.items()}
    out = []
    for path, found in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = ",".join(map(str, sorted(c for c in found if paths[c] == path)))
        children = sum(len(p) == len(path) + 1 for p in below)
        leaves = sum(not any(q[:-1] == p for q in members if q) for p in below)
        parent = min(members[path[:-1]]) if path else None
        out.append((min(found), len(path), parent, len(found), children, leaves, sum(saved[p] for p in below), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows, ids=None):
    names = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted((tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, COLUMNS), names).collect()), key=str)


@pytest.mark.parametrize("seed", range(3))
def test_against_dictionaries(spark, seed):
    draw = random.Random(seed)
    rows = []
    for conv in range(120):
        for turn in range(draw.choice([1, 2, 3, 6])):
            rows.append((conv * 7919, turn, "ua"[turn % 2], draw.choice(["hi", "hi there", "x  y z", ""])))
    rows += [(10**12 + i, 0, "u", "hi") for i in range(150)]  # many equal ones, over blocks of ids
    assert found(spark, rows, [5, 7919]) == plain(rows, [5, 7919])


def test_odd_rows(spark):
    rows = [
        (1, None, "u", "first"), (1, 0, None, None), (1, 0, "u", "again"), (2, 3, "u", "first"),
        (3, 1, "u", "first"), (3, 1, "u", "first"), (4, 1, "u", "  café " * 5000),
    ]
    assert found(spark, rows) == plain(rows)
    assert found(spark, []) == []
    assert found(spark, [], [3, 4]) == plain([], [3, 4])
    assert found(spark, [(None, 1, "u", "x")]) == []
    clashing = spark.createDataFrame([(1, 0, "u", "x", 9, "y")], COLUMNS + ", depth long, path string")
    assert [tuple(r)[:4] for r in trie.prefix_trie(clashing).orderBy("depth").collect()] == [(1, 0, None, 1), (1, 1, 1, 1)]


def test_closing_parentheses():
    draw = random.Random(1)
    for size in (1, 5, 40, 3000):
        opens, depth = [], 0
        for left in range(2 * size, 0, -1):
            up = depth == 0 or (depth < left and draw.random() < 0.6)
            opens.append(up)
            depth += 1 if up else -1
        stack, closes = [], {}
        for place, up in enumerate(opens):
            if up:
                stack.append(place)
            else:
                closes[stack.pop()] = place
        places = np.flatnonzero(opens)
        assert trie.Excess(np.array(opens)).find_close(places, 100).tolist() == [closes[p] for p in places.tolist()]
