"""Finding hot keys: keys holding more rows than one task should process.

A key is hot when it has more rows than ``max(min_rows, total_rows /
partitions)``, where ``partitions`` is ``spark.sql.shuffle.partitions``: such a
key alone would make its task larger than an even share of the shuffle.  The
per-key counts are a map-side combined aggregation, and only the hot keys
(at most ``partitions`` of them by construction) leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with fewer rows than this are never split, whatever the table size.
MIN_HOT_ROWS = 50_000

# So many wide rows of hot keys fit in one task's memory while they are sorted.
SPLIT_ROWS = 100_000


@dataclass(frozen=True)
class HotKeys:
    """Hot keys (``table`` with the key column and ``_rows``, or None) and the threshold used."""

    table: DataFrame | None
    threshold: int
    values: tuple = ()
    #: Whether the rows at hand belong to hot keys only.
    alone: bool = False
    #: How many rows all hot keys have.
    rows: int = 0

    def holds(self, key: str) -> Column:
        """Whether a row's key is hot.  As a list of values, a filter on it reaches the scan."""
        return F.col(key).isin(*self.values)

    def spread(self, df: DataFrame, *columns: str) -> DataFrame:
        """Rows of hot keys dealt out by ``columns``, few enough for each task.

        The number of partitions is fixed: rows of one key compress so well that Spark, which goes by
        size, would merge millions of them into one task.
        """
        return df.repartition(-(-self.rows // SPLIT_ROWS), *columns)


def hot_keys(df: DataFrame, key: Sequence[str], min_rows: int = MIN_HOT_ROWS) -> HotKeys:
    """Hot values of the one column in ``key``, with their row counts, and the threshold used.

    The table is None when no key is hot.  Otherwise it is a local table marked
    for broadcast; it has at most ``partitions`` rows because each hot key holds
    more than ``1 / partitions`` of all rows.  Counting a superset of the rows
    (for example before de-duplication) is fine: hot keys only steer how work
    is partitioned, never what is computed.  NULL is never a hot key.
    """
    (name,) = key
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(name).agg(F.count(F.lit(1)).alias("_rows")).persist(StorageLevel.MEMORY_AND_DISK)
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    threshold = max(min_rows, -(-total // partitions))
    hot = counts.where((F.col("_rows") > threshold) & F.col(name).isNotNull()).collect()
    counts.unpersist()
    if not hot:
        return HotKeys(None, threshold)
    table = F.broadcast(spark.createDataFrame(hot, counts.schema))
    return HotKeys(table, threshold, tuple(sorted(row[0] for row in hot)), rows=sum(row["_rows"] for row in hot))
