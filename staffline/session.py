"""A SparkSession configured for this library's workloads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "staffline", **conf: str) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the web UI off.

    Adaptive execution coalesces small shuffle partitions, turns joins whose
    measured input is small into broadcast joins, and splits skewed join
    partitions at run time.  Extra ``conf`` entries override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    for key, value in {**defaults, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
