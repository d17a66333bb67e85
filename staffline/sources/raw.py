"""Scan the six raw HR tables with explicit schemas.

Explicit schemas skip schema inference, pin the column types the rest of the
library relies on, and let Catalyst push filters and column pruning into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.model import SCHEMAS, TABLE_NAMES, HrTables


def table_path(source_dir: str, name: str) -> str:
    """Location of one table's Parquet data below ``source_dir`` (any Hadoop URI)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table by name with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_raw_tables(spark: SparkSession, source_dir: str) -> HrTables:
    """Read all six raw tables from ``source_dir``."""
    return HrTables(**{name: read_table(spark, source_dir, name) for name in TABLE_NAMES})
