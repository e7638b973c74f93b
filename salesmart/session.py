"""SparkSession setup for the CLI. Library functions use the session passed by the caller."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings improve performance and output readability; they do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed join partitions and oversized output partitions. Both are on by default.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sales rows are narrow: at the default of 256 MB, a hot key would leave ten million rows in one task.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "96m",
    # Above 2000 shuffle partitions, Spark would otherwise report only average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Unlike the default INT96, this encoding has min/max statistics, so high-water mark filters can skip old files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A warehouse load generates several hundred classes; keep them cached for the next load.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one configured by spark-submit."""
    builder = SparkSession.builder.appName("salesmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
