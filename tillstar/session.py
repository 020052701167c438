"""Build a Spark session with the settings that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed join and output partitions, and picks broadcast joins from runtime sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up checkpoints once no DataFrame references them. Long-running streams depend on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default codegen cache holds, so each micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tillstar").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
