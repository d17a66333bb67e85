"""Join strategies that stay balanced at scale.

Two situations need care in this model:

* Dimension-like inputs (departments, manager terms, peer benchmarks) are tiny
  but are joined on low-cardinality keys.  A shuffle join on such a key sends
  each key to one task, so Development's staff would all land in one task.
  :func:`join_small` broadcasts them, but only after counting them, and falls
  back to an ordinary shuffle join when they turn out large (then the key has
  many values and hashing spreads it).
* A single person can own a large share of a history (bulk adjustment rows).
  :func:`join_splitting_hot_keys` finds such keys by counting rows per key,
  splits their rows over several salted sub-keys and copies the other side's
  rows for those keys only, so no task receives a whole hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.operators.skew import MIN_HOT_ROWS, HotKeys, hot_keys

# Inputs up to this many rows are broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000


@lru_cache(maxsize=128)
def checked_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame | None:
    """Persist ``df``, count it, and return it marked for broadcast if it is small enough.

    Returns ``None`` when it has more than ``max_rows`` rows, and then gives up the
    copy unless the caller had persisted it already.  The persisted copy
    is recomputed from its lineage if an executor holding it is lost.  A
    DataFrame is checked once; later joins reuse the answer.
    """
    owned = df.storageLevel == StorageLevel.NONE
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    rows = kept.limit(max_rows + 1).count()
    if rows > max_rows:
        if owned:
            kept.unpersist()
        return None
    return F.broadcast(kept)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with a side expected to be small: broadcast it if its size checks out."""
    checked = checked_small(small, max_rows)
    if checked is not None:
        return big.join(checked, on, how)
    return big.join(small, on, how)


def join_splitting_hot_keys(
    big: DataFrame,
    other: DataFrame,
    key: str,
    condition: Column | None = None,
    min_hot_rows: int = MIN_HOT_ROWS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner equi-join on ``key`` (plus ``condition``) that splits hot keys of ``big``.

    Hot keys are found by :func:`~staffline.operators.skew.hot_keys`.  Rows of a
    hot key are spread over ``ceil(rows / threshold)`` salt values by a hash of
    the whole row; that key's rows in ``other`` are copied once per salt value.
    Other keys get salt 0 and are not copied.  The result is the same as a
    plain join: salting only changes which task handles a pair.

    Both inputs must share only the column ``key``.  ``hot`` passes hot keys
    found earlier; otherwise they are counted on ``big``.
    """
    found = hot if hot is not None else hot_keys(big, [key], min_hot_rows)
    if found.table is None:
        joined = big.join(other, key)
        return joined.where(condition) if condition is not None else joined

    splits = found.table.select(key, F.ceil(F.col("_rows") / F.lit(found.threshold)).cast("int").alias("_splits"))
    salted_big = big.join(splits, key, "left").withColumn(
        "_salt",
        F.when(F.col("_splits").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.col("_splits"))
        ),
    )
    salted_other = other.join(splits, key, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_splits").isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col("_splits") - 1)
            )
        ),
    )
    joined = salted_big.drop("_splits").join(salted_other.drop("_splits"), [key, "_salt"]).drop("_salt")
    return joined.where(condition) if condition is not None else joined
