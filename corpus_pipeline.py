"""Training corpus from raw documents: filter, de-duplicate, sanitise, mix and pack.

Each stage takes (spark, docs, folder), where ``folder`` holds the side tables, and returns a
DataFrame; all but the last keep the columns of the documents. :func:`run` writes every stage's
result and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import mixing, packing, privacy, simhash, toxicity
from staffline.llm.shared import stored
from staffline.llm.tokens import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays below 0.3, learned from the labelled ones among them."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    labelled = docs.select("doc_id", "text").join(labels, "doc_id").select(F.col("doc_id").alias("name"), "text", "toxic")
    model = toxicity.fit(docs, labelled)
    return docs.where(toxicity.toxicity(model, F.col("text"))["score"] < 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle=3, radius=3)


def remove_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts with personal data and the words that give it away generalised."""
    return privacy.sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn so that sources share the corpus by their weights."""
    return mixing.mix(docs, weights=[1, 2, 3], most_copies=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, placed in sequences of 1024."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=1024, remember=300_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", remove_private_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
