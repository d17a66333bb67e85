"""Mixing sources to target weights, by splitting exact quotas of blocks among output shards.

Documents of a source fall into blocks by a hash. A source whose target exceeds its size gives whole
copies of its blocks and part of one more. Its blocks make up a quota, and a tree of multivariate
hypergeometric draws splits all quotas between halves of the shards until each shard knows how many
blocks of every source it gets. Shards then draw that many of the source's permuted blocks, no block
twice, and order their documents by a hash. Everything is a function of the seed, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.shared import checkpointed
from staffline.llm.words import WORD


#: Blocks of a source are numbered in parts: so many in a row, or those whose hashes share so many leading bits.
PART_BLOCKS = 1 << 16
PART_BITS = 12


def word_count(text: str) -> Column:
    """Number of words of a text column; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: list[int], most_copies: int) -> DataFrame:
    """``source``, ``source_no``, ``source_size`` and ``target`` from (``source``, ``size``) rows.

    Weights go round the sources in code point order, null last. All targets add up to all sizes;
    one that would exceed ``most_copies`` times its source's size stops there, and the others share
    the rest by weight. The windows run over one row for each source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("source_no", F.row_number().over(order) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most_copies)
    # sources reach their limit in the order of limit / weight; try each as the first that does not
    rising = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    behind = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - before) / behind
    sources = sources.withColumn("level", level)
    sources = sources.withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
    target = F.least(F.col("level") * F.col("weight"), F.col("limit").cast("double"))
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def _draw(population: str, marked: str, drawn: str, uniform: str) -> str:
    """SQL for a hypergeometric draw: how many of ``drawn`` items are marked.

    It inverts the distribution over twelve standard deviations around its peak, which leaves out
    less than the rounding of a double.
    """
    ratio = "(s.k - {k}) * (s.n - {k}) / (({k} + 1D) * (s.pop - s.k - s.n + {k} + 1D))"
    steps = "IF(s.z > s.a, sequence(s.a, s.z - 1), array())"
    up = ratio.format(k="i")
    return f"""
    aggregate(array(named_struct('pop', {population}, 'k', {marked}, 'n', {drawn}, 'u', {uniform})), 0L, (unused, t) ->
      aggregate(array(named_struct('pop', t.pop, 'k', t.k, 'n', t.n, 'u', t.u,
          'a', greatest(0L, t.n - t.pop + t.k, bigint(floor(t.n * (t.k / greatest(t.pop, 1L)) - 12 * sqrt(least(t.k, t.n, t.pop - t.k, t.pop - t.n)) - 12))),
          'z', least(t.k, t.n, bigint(ceil(t.n * (t.k / greatest(t.pop, 1L)) + 12 * sqrt(least(t.k, t.n, t.pop - t.k, t.pop - t.n)) + 12))))), 0L, (unused2, s) ->
        aggregate({steps}, named_struct('w', 1D, 'left', s.u * aggregate({steps}, named_struct('w', 1D, 'sum', 1D),
              (x, i) -> named_struct('w', x.w * {up}, 'sum', x.sum + x.w * {up}), x -> x.sum), 'at', s.a),
          (x, i) -> IF(x.left < x.w, named_struct('w', x.w, 'left', -1D, 'at', x.at),
                       named_struct('w', x.w * {up}, 'left', x.left - x.w, 'at', i + 1)), x -> x.at)))"""


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """``shard``, ``source_no`` and ``number`` of blocks from one row with an array ``quotas``.

    Each level of the tree halves the shards of a node and draws how many of its blocks, source by
    source, go to the left half. Shard sizes differ by a block at most at each level.
    """
    nodes = quotas.select(F.lit(0).alias("first"), F.lit(shards).alias("shards"), "quotas")
    total = "aggregate(quotas, 0L, (x, q) -> x + q)"
    uniform = f"shiftrightunsigned(xxhash64({seed}L, first, shards, j), 11) / 9007199254740992D"
    draw = _draw("s.pool", "quotas[j]", "s.places", uniform)
    left = f"""aggregate(sequence(0, size(quotas) - 1),
        named_struct('pool', {total}, 'places', {total} * (shards div 2) div shards, 'taken', cast(array() as array<bigint>)),
        (s, j) -> aggregate(array({draw}), s, (old, x) -> named_struct('pool', old.pool - quotas[j], 'places', old.places - x, 'taken', array_append(old.taken, x))),
        s -> s.taken)"""
    for _ in range((shards - 1).bit_length()):
        halves = nodes.withColumn("left", F.when(F.col("shards") > 1, F.expr(left)))
        nodes = halves.select(F.inline(F.expr("""IF(shards > 1,
            array(struct(first, int(shards div 2) AS shards, left AS quotas),
                  struct(int(first + shards div 2) AS first, int(shards - shards div 2) AS shards, zip_with(quotas, left, (q, x) -> q - x) AS quotas)),
            array(struct(first, shards, quotas)))""")))
    return nodes.select(F.col("first").alias("shard"), F.posexplode("quotas").alias("source_no", "number"))


def _with_sum_before(blocks: DataFrame, value: Column, part: Column, order: list[str | Column]) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the source's earlier blocks.

    ``part`` rises with the order. Parts are summed apart and then offset by the totals of earlier
    parts, so that no task gets all blocks of a large source.
    """
    earlier = lambda amount, window: F.coalesce(F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.withColumn("part", part)
    totals = blocks.groupBy("source_no", "part").agg(F.sum(value).alias("held"))
    ahead = totals.select("source_no", "part", earlier(F.col("held"), Window.partitionBy("source_no").orderBy("part")).alias("ahead"))
    within = blocks.withColumn("before", earlier(value, Window.partitionBy("source_no", "part").orderBy(*order)))
    return within.join(ahead, ["source_no", "part"]).withColumn("before", F.col("before") + F.col("ahead")).drop("part", "ahead")


def place(rows: DataFrame, slim: DataFrame, *, weights: list[int], most_copies: int, block_words: int, shard_words: int, seed: int) -> DataFrame:
    """Give each row (``id``, ``source``, ``size``, ...) ``source_size``, ``target`` and ``shards``:
    the shard of each copy that the mix takes, none for rows left out. Other columns are kept.

    ``slim`` has these three columns of the same rows; all planning reads it alone."""
    sizes = checkpointed(slim.groupBy("source").agg(F.sum("size").alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    sources = checkpointed(targets(sizes, weights, most_copies))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    sources = sources.withColumn("whole", whole.cast("long"))
    sources = sources.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words))
    token = F.xxhash64(F.lit(seed + 1), "id", "size")

    def in_blocks(some: DataFrame) -> DataFrame:
        named = some.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
        return named.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "id"), blocks))

    # where each block lies in its source's order decides whether the last copy takes it
    made = in_blocks(slim).groupBy("source_no", "block", "whole", "rest").agg(F.sum("size").alias("words"))
    made = _with_sum_before(made, F.col("words"), F.floor(F.col("block") / PART_BLOCKS), ["block"])
    copies = F.col("whole") + F.when(F.col("before") < F.col("rest"), 1).otherwise(0)
    made = checkpointed(made.withColumn("copies", copies.cast("int")))

    # one permutation of all copied blocks of a source; shards take consecutive runs of it
    units = made.where("copies > 0").select("source_no", "block", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    units = units.withColumn("place", F.xxhash64(F.lit(seed), "source_no", "copy", "block"))
    units = _with_sum_before(units, F.lit(1), F.shiftright("place", 64 - PART_BITS), ["place", "copy", "block"])
    units = units.withColumn("turn", F.col("before") + 1)
    number = made.groupBy("source_no").agg(F.sum("copies").alias("number"))
    quotas = number.agg(F.transform(F.array_sort(F.collect_list(F.struct("source_no", "number"))), lambda x: x["number"]).alias("quotas"))
    shards = max(1, -(-total // shard_words))
    runs = split_quotas(quotas.where(F.size("quotas") > 0), shards, seed)
    ahead = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("start", F.coalesce(F.sum("number").over(ahead), F.lit(0))).where("number > 0")
    turns = runs.select("source_no", "shard", F.explode(F.sequence(F.col("start") + 1, F.col("start") + F.col("number"))).alias("turn"))
    drawn = units.join(turns, ["source_no", "turn"]).groupBy("source_no", "block").agg(F.collect_list(F.struct("copy", "shard")).alias("drawn"))

    # the last copy of a source ends inside one block, of which it takes the documents that fill it best
    cut = made.where("before < rest AND before + words > rest").select("source_no", "block", (F.col("rest") - F.col("before")).alias("room"))
    in_cut = in_blocks(slim).where("size > 0").join(cut, ["source_no", "block"])
    listed = in_cut.groupBy("source_no", "block", "room").agg(F.array_sort(F.collect_list(F.struct(token.alias("token"), "size"))).alias("docs"))
    filled = listed.select("source_no", "block", F.expr(FILL).alias("part"))
    drawn = checkpointed(drawn.join(filled, ["source_no", "block"], "left"))

    placed = in_blocks(rows).join(drawn, ["source_no", "block"], "left")
    part = F.col("part").isNull() | (F.col("size") == 0) | F.array_contains("part", token)
    taken = F.filter(F.coalesce("drawn", F.array()), lambda x: (x["copy"] < F.col("whole")) | part)
    return placed.withColumn("shards", F.transform(F.array_sort(taken), lambda x: x["shard"])).drop("source_no", "block", "drawn", "part", "whole", "rest")


#: Takes documents in a random order wherever they fit into the room, then one more if that comes nearer.
FILL = """transform(array(aggregate(docs, named_struct('room', double(room), 'part', cast(array() AS array<bigint>)),
        (s, d) -> IF(d.size <= s.room, named_struct('room', s.room - d.size, 'part', array_append(s.part, d.token)), s))),
    s -> concat(s.part, array_compact(array(
        array_min(transform(filter(docs, d -> NOT array_contains(s.part, d.token) AND d.size < 2 * s.room),
                            d -> named_struct('over', d.size - s.room, 'token', d.token))).token))))[0]"""


def plan_mix(docs: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source", weights: list[int] | None = None, most_copies: int = 3, block_words: int = 100_000, shard_words: int = 4_000_000, seed: int = 1) -> DataFrame:
    """Which documents a mix takes and where: ``id``, ``source``, ``size``, ``source_size``, ``target``
    and ``shards``, with one row for each row of the table.

    A size is a number of words, 0 for a null or blank text. Null is a source of its own. Repeated
    rows are placed alike, a null key is a key like any other, and an empty table gives no rows.
    """
    rows = checkpointed(docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(text).alias("size")))
    return place(rows, rows, weights=weights or [1, 2, 3], most_copies=most_copies, block_words=block_words, shard_words=shard_words, seed=seed)


def mix(docs: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source", weights: list[int] | None = None, most_copies: int = 3, block_words: int = 100_000, shard_words: int = 4_000_000, seed: int = 1) -> DataFrame:
    """The mixed corpus itself, all columns unchanged: a row for each copy taken, shard after shard,
    in a random order within each. Odd rows are treated as :func:`plan_mix` says."""
    rows = docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"), F.struct("*").alias("document"))
    placed = place(rows, checkpointed(rows.select("id", "source", "size")), weights=weights or [1, 2, 3], most_copies=most_copies, block_words=block_words, shard_words=shard_words, seed=seed)
    copies = placed.select("id", "document", F.posexplode("shards").alias("copy", "shard"))
    order = ["shard", F.xxhash64(F.lit(seed + 2), "copy", "id")]
    return copies.repartition("shard").sortWithinPartitions(*order).select("document.*")
