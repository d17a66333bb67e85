"""The operators of this package, each over its whole table.

Every function takes (spark, folder) with the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import forest, kdtree, mixing, packing, phrases, privacy, quality, simhash, token_files, toxicity, warc
from staffline.llm import whitening
from staffline.llm.shared import shared_folder
from staffline.llm.tokens import tokenizer_file


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page into web archives and read back what they hold for each page."""
    path = shared_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    page = lambda column: F.regexp_extract(column, "([0-9-]+)$", 1).try_cast("long")
    return warc.read_archives(spark, path, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "target_uri",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's tokens in as few sequences of 1024 as best fit finds."""
    docs = _table(spark, folder, "documents")
    placed = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=1024, with_ids=False)
    return placed


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's tokens into Huffman-coded files and locate them there."""
    return token_files.token_index(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates that it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, radius=3)
    hexadecimal = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", hexadecimal.alias("fingerprint"), F.col("component").alias("component_id"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weights 1, 2, 3 by source takes."""
    placed = mixing.plan_mix(_table(spark, folder, "documents"), weights=[1, 2, 3], most_copies=3)
    taken = F.col("size") * F.size("shards")
    return placed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"), "source", "shards")


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector, in whole 1024ths of a component."""
    whole = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.when(finite, whole).alias("whole"))
    found = kdtree.exact_top_k(vectors, F.col("id") % 100 == 0, 10, vector=F.col("whole"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def near_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty near vectors by inner product for every twentieth vector, from the prefix forest."""
    found = forest.nearest(_table(spark, folder, "embeddings"), F.col("id") % 20 == 0, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labelled = docs.where(~held_out).join(_table(spark, folder, "labels").select("doc_id", "toxic"), "doc_id")
    model = toxicity.fit(docs, labelled.select(F.col("doc_id").alias("name"), "text", "toxic"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("found"))
    score = F.col("found.score")
    return scored.select("doc_id", "held_out", score.alias("score"), F.when(score >= 0.3, 1).otherwise(0).alias("predicted"), "found.evidence")


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data or words that give it away."""
    found = privacy.find_private(_table(spark, folder, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in privacy.KINDS]
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts[:4], F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"), counts[4])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 35 words that occur elsewhere too."""
    kept = phrases.remove_repeated(_table(spark, folder, "documents").select("doc_id", "text"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every vector, counted in 256ths."""
    found = whitening.whiten(_table(spark, folder, "embeddings"), steps=256, most=4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it passes all rules."""
    return quality.judge(_table(spark, folder, "documents")).drop("rejected_by")
