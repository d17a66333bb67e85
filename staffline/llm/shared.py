"""Folders that all executors see, and tables and raw files kept in them while a job runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder below ``spark.checkpoint.dir``, which all executors share.

    Where the setting is missing, a local session gets a temporary folder and keeps it for later
    calls; a cluster has no safe default, so there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, computed now and read from the shared folder later, without their lineage."""
    shared_folder(df.sparkSession, "")
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write rows as a compressed table in a new shared folder; give the table and its path."""
    path = shared_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made with :func:`shared_folder`."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def write_bytes(df: DataFrame, column: str, path: str, terminator: str) -> None:
    """Write a binary column as raw files, one per partition, each value followed by a terminator.

    Spark's text writer passes bytes through unchanged and commits files only when their task
    succeeds, so a lost executor leaves no half-written file behind. It always ends a value with a
    separator; callers choose one that their file format defines as padding.
    """
    df.select(F.col(column).cast("string")).write.option("lineSep", terminator).text(path)
