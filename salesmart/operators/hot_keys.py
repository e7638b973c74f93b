"""Hot key detection and salting for skewed joins.

Adaptive query execution (AQE) handles skew at no extra cost, using shuffle statistics. In sessions where
it can't, hot keys are detected in an extra pass and salted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from salesmart.operators.frequent import most_frequent
from salesmart.storage.scratch import create_local_dataframe

SALT = "_salt"

# Any key beyond this limit has less than 0.1% of the rows and is treated as a regular key.
_MAX_HOT_KEYS = 1000
# Above this many partitions, Spark reports average block sizes by default, which hides skew.
_MAX_MEASURED_PARTITIONS = 2000


class FrequentKeys(NamedTuple):
    """Estimated row counts of the most frequent keys, indexed by the key's `xxhash64`, and the total row count."""

    counts: dict[int, int]
    total: int


def estimate_frequent_keys(df: DataFrame, keys: Sequence[str]) -> FrequentKeys:
    """Estimate the most frequent keys in one pass, shuffling fixed-size sketches instead of rows."""
    hashes_df = df.select(lit(True).alias("all_rows"), xxhash64(*keys).alias("hash"))
    estimates = most_frequent(hashes_df, "all_rows", ["hash"], _MAX_HOT_KEYS).collect()
    return (
        FrequentKeys(dict(estimates[0]["hash"]), estimates[0]["total"])
        if estimates
        else FrequentKeys({}, 0)
    )


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether AQE skew join handling is enabled and block sizes are accurate enough to detect skew."""
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    if any(spark.conf.get(config_key).lower() != "true" for config_key in config_keys):
        return False
    if get_shuffle_partitions(spark) <= _MAX_MEASURED_PARTITIONS:
        return True
    return float(spark.conf.get("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0


def salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a `SALT` column to both sides to distribute the hot keys of `df` without changing the join result.

    A hot key gets one salt per partition's worth of rows, and its lookup rows are replicated for each salt. The salt
    is derived from the input partition id, so it splits even identical rows and is stable across task retries.
    """
    spark = df.sparkSession
    key_hash = xxhash64(*keys)
    counts, total_rows = estimate_frequent_keys(df, keys)
    rows_per_partition = max(total_rows / get_shuffle_partitions(spark), 1)
    salt_counts = [
        (value, math.ceil(count / rows_per_partition))
        for value, count in counts.items()
        if count > rows_per_partition
    ]
    hot_keys_df = broadcast(
        create_local_dataframe(spark, salt_counts, "_hot_hash bigint, _salt_count int")
    )
    salt_count = coalesce("_salt_count", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(hot_keys_df, key_hash == col("_hot_hash"), "left")
        return joined_df.withColumn(SALT, salt).drop(*hot_keys_df.columns)

    all_salts = explode(sequence(lit(0), salt_count - 1))
    return add_salt(df, spark_partition_id() % salt_count), add_salt(
        lookup_df, all_salts
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
