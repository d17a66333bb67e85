"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.shared import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (one of its nodes) for every node of the links (``a``, ``b``).

    In each round every node joins the neighbour, or itself, that comes first in a fresh random
    order, and the links move to the joined nodes. A constant share of the nodes disappears in each
    round, long chains included, until no link is left. Each round reads a checkpoint.
    """
    links = checkpointed(links.select("a", "b").where("a != b").distinct())
    steps: list[DataFrame] = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = lambda column: F.struct(F.xxhash64(F.lit(len(steps)), column).alias("turn"), F.col(column).alias("node"))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("other"))
        joined = checkpointed(first.select("node", F.least(order("node"), "other")["node"].alias("to")))
        steps.append(joined)
        moved = links.join(joined.select(F.col("node").alias("a"), F.col("to").alias("x")), "a").join(joined.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
        links = checkpointed(moved.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop().select("node", F.col("to").alias("component"))
    while steps:
        later = found.select(F.col("node").alias("to"), "component")
        found = steps.pop().join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return found
