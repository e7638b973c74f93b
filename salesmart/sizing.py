"""Scale the partition count with the input size to keep task size bounded.

Spark sizes tasks by compressed bytes. A sale takes about ten bytes in Parquet and twenty times that in a sort or a
hash table, so with Spark's defaults a single task processes millions of sales and spills to disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TASK_BYTES = 16 * 1024 * 1024

# Approximate ratio of a row's shuffle size to its Parquet size.
_SHUFFLE_GROWTH = 4
# Higher partition counts are left to the caller: above this limit, Spark needs an extra setting to detect skew.
_MAX_PARTITIONS = 2000
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Settings that limit a task's input size, as multiples of the target task size.
_BOUNDS = {
    "spark.sql.files.maxPartitionBytes": 1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 3,
}


def tune_session_for_input(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Return a cloned session tuned for `input_bytes` of Parquet, or the original if no tuning is needed.

    Tuning only reduces task size and never modifies the original session.
    """
    if input_bytes <= TASK_BYTES:
        return spark
    shuffle_bytes = input_bytes * _SHUFFLE_GROWTH
    current_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    target_partitions = min(shuffle_bytes // TASK_BYTES + 1, _MAX_PARTITIONS)
    task_bytes = max(
        TASK_BYTES, shuffle_bytes // max(target_partitions, current_partitions)
    )
    limits = {name: multiplier * task_bytes for name, multiplier in _BOUNDS.items()}
    overrides = {
        name: limit
        for name, limit in limits.items()
        if limit < _get_conf_bytes(spark, name)
    }
    if target_partitions > current_partitions:
        overrides[_SHUFFLE_PARTITIONS_SETTING] = target_partitions
    if not overrides:
        return spark
    tuned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in overrides.items():
        tuned_session.conf.set(name, str(value))
    return tuned_session


def _get_conf_bytes(spark: SparkSession, setting: str) -> int:
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(setting))
