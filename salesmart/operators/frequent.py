"""Approximate top-k column values using fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

# Keeps the error of each estimated count below 0.1% of the group's row count.
_TRACKED_VALUES = 6000
# A very large scan produces too many sketches for one task, so they are first merged into this many buckets.
_SKETCH_BUCKETS = 500


def most_frequent(
    df: DataFrame, group_column: str, columns: Sequence[str], k: int
) -> DataFrame:
    """Return each group's `total` row count and, per column, up to `k` structs of `item` and estimated `count`."""
    sketches = [
        expr(f"approx_top_k_accumulate({name}, {_TRACKED_VALUES}) AS {name}")
        for name in columns
    ]
    estimates = [
        expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {_TRACKED_VALUES}), {k}) AS {name}"
        )
        for name in columns
    ]
    return (
        df.select(
            group_column,
            *columns,
            (spark_partition_id() % _SKETCH_BUCKETS).alias("_lot"),
        )
        .groupBy(group_column, "_lot")
        .agg(count("*").alias("total"), *sketches)
        .groupBy(group_column)
        .agg(F.sum("total").alias("total"), *estimates)
    )
