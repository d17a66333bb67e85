"""Operators against brute-force versions on hand-built rows, including a hot key."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from staffline.operators.joins import join_small, join_splitting_hot_keys
from staffline.operators.sequence import ordered_neighbors
from staffline.operators.skew import hot_keys


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    # Key 1 is hot: many rows, several sharing each date.
    for i in range(400):
        rows.append((1, rnd.randint(0, 30), rnd.randint(0, 5), i))
    for key in range(2, 40):
        for i in range(rnd.randint(1, 6)):
            rows.append((key, rnd.randint(0, 30), rnd.randint(0, 5), 1000 * key + i))
    rows.append((None, 3, 1, 99999))
    return rows


def _expected(rows):
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    out = {}
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[1], r[2], r[3]))
        n = len(items)
        for i, r in enumerate(items):
            out[r[3]] = (items[i - 1][3] if i else None, i + 1, n - i)
    return out


def _check(spark, min_hot_rows):
    rows = _rows()
    df = spark.createDataFrame(rows, "k bigint, d int, t int, v bigint").repartition(5)
    got = ordered_neighbors(
        df, ["k"], ["d", "t", "v"], ["v"], position="pos", position_from_end="rev", min_hot_rows=min_hot_rows
    ).collect()
    assert len(got) == len(rows)
    expected = _expected(rows)
    for r in got:
        assert (r.previous_v, r.pos, r.rev) == expected[r.v], r


def test_ordered_neighbors_with_hot_key_split(spark):
    assert hot_keys(spark.createDataFrame(_rows(), "k bigint, d int, t int, v bigint"), ["k"], 1).table is not None
    _check(spark, min_hot_rows=1)


def test_ordered_neighbors_without_hot_keys(spark):
    _check(spark, min_hot_rows=10**9)


def test_join_splitting_hot_keys_equals_plain_join(spark):
    rows = _rows()
    big = spark.createDataFrame(rows, "k bigint, d int, t int, v bigint")
    other = spark.createDataFrame(
        [(k, lo, lo + 10) for k in range(1, 40) for lo in (0, 15)] + [(1, 40, 50)], "k bigint, lo int, hi int"
    )
    cond = (F.col("d") >= F.col("lo")) & (F.col("d") <= F.col("hi"))
    salted = join_splitting_hot_keys(big, other, "k", cond, min_hot_rows=1)
    plain = big.join(other, "k").where(cond)
    cols = ["k", "d", "t", "v", "lo", "hi"]
    assert sorted(salted.select(cols).collect()) == sorted(plain.select(cols).collect())
    assert salted.count() > 0


def test_entity_history_by_department(spark, data_root):
    import os

    from staffline import jobs

    rows = jobs.entity_history(
        spark, os.path.join(data_root, "sf0.001"), "d004", table="department_manager", key="department_id"
    ).collect()
    assert rows and all(r.department_id == "d004" for r in rows)
    assert [r.from_date for r in rows] == sorted(r.from_date for r in rows)


def test_a_side_too_large_to_broadcast_is_not_kept_in_memory(spark):
    big = spark.range(20).withColumn("a", F.col("id") * 2)
    large, own = (spark.range(n).withColumn("b", F.col("id") * 3) for n in (11, 12))
    own.persist()
    for side in (large, own):
        assert join_small(big, side, "id", max_rows=10).count() == side.count()
    assert not large.storageLevel.useMemory and own.storageLevel.useMemory
    own.unpersist()
    small = spark.range(5).withColumn("b", F.col("id") * 3)
    assert join_small(big, small, "id", max_rows=10).count() == 5 and small.storageLevel.useMemory
