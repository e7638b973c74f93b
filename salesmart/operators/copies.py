"""Skew handling for very large groups of duplicate rows that must all be preserved.

Duplicates share every key, so they always land in one partition, and they compress so well that adaptive query
execution (AQE) doesn't detect the skew. Each such group is therefore collapsed into one row with a count, and
expanded in parallel after the last shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from salesmart.operators.hot_keys import estimate_frequent_keys, get_shuffle_partitions
from salesmart.operators.joins import is_small

COPY_COUNT_COLUMN = "_copies"

# Row count above which a key's duplicates are collapsed, and the chunk size for expanding them.
PORTION = 100_000


def collapse_hot_key_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse the identical rows of each hot key into one row, with their count in `COPY_COUNT_COLUMN`.

    Detecting hot keys scans the key columns, unless the input is small. If there are no hot keys, the input is
    returned unchanged. The result can be joined and filtered before calling `expand_duplicates`.
    """
    if is_small(rows.select(*keys)):
        return rows
    hot_hashes = [
        key_hash
        for key_hash, count in estimate_frequent_keys(rows, keys).counts.items()
        if count > PORTION
    ]
    if not hot_hashes:
        return rows
    is_hot = xxhash64(*keys).isin(hot_hashes)
    collapsed_df = (
        rows.filter(is_hot)
        .groupBy(*rows.columns)
        .agg(F.count("*").alias(COPY_COUNT_COLUMN))
    )
    return rows.filter(~is_hot).unionByName(collapsed_df, allowMissingColumns=True)


def expand_duplicates(rows: DataFrame) -> DataFrame:
    """Expand each collapsed row back into its duplicates. Other rows aren't shuffled."""
    if COPY_COUNT_COLUMN not in rows.columns:
        return rows
    columns = [name for name in rows.columns if name != COPY_COUNT_COLUMN]
    is_collapsed = col(COPY_COUNT_COLUMN).isNotNull()
    expanded_df = (
        rows.filter(is_collapsed)
        .selectExpr(
            "*", f"explode(sequence({COPY_COUNT_COLUMN}, 1, -{PORTION})) AS _remaining"
        )
        .repartition(get_shuffle_partitions(rows.sparkSession), "_remaining", *columns)
        .selectExpr("*", f"explode(sequence(1, least(_remaining, {PORTION})))")
    )
    return (
        rows.filter(~is_collapsed)
        .select(*columns)
        .unionByName(expanded_df.select(*columns))
    )
