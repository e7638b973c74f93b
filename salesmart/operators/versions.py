"""Deduplication and change detection: select the first, latest or changed records for each key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from salesmart.functions.columns import ColumnOrName
from salesmart.operators.copies import collapse_hot_key_duplicates
from salesmart.operators.joins import is_small, semi_join, lookup_join
from salesmart.operators.sieve import BloomFilter
from salesmart.storage.scratch import materialize

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows for each key, numbered in `rank`.

    Spark also applies the limit in each task before the shuffle (for a `limit` up to 1000), so a hot key
    shuffles only `limit` rows per task instead of all its rows.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key according to `order`."""
    return top_per_key(rows, keys, order, 1).drop("rank")


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str] = (),
    few_repeats: bool = False,
) -> DataFrame:
    """Return the latest record for each key, breaking ties by `tiebreakers` ascending, nulls last.

    Use `few_repeats` for wide stored tables with mostly unique keys. The result is the same, but the keys of a large
    table are counted first so that rows with a unique key can bypass the shuffle.
    """
    order = [desc("delivered_at"), *map(asc_nulls_last, tiebreakers)]
    if not few_repeats or is_small(rows):
        return first_per_key(rows, keys, order)
    duplicate_keys_df = (
        rows.groupBy(*keys).agg(count("*").alias("_rows")).filter(col("_rows") > 1)
    )
    has_null_key = expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    candidates_df, unique_df = BloomFilter.of_keys(duplicate_keys_df, keys).split(
        rows, also=has_null_key
    )
    return unique_df.unionByName(first_per_key(candidates_df, keys, order))


def latest_deliveries(
    rows: DataFrame, keys: Sequence[str], bundled: bool = False
) -> DataFrame:
    """Return all rows from each key's latest delivery, including duplicates.

    A ranking window would send all of a key's duplicates to one task. Instead, the few redelivered keys are
    identified from the key columns alone, and an anti join removes their older rows. In a large table,
    rows with other keys bypass that join.
    With `bundled`, the result is collapsed by `collapse_hot_key_duplicates`, for callers with downstream shuffles.
    """
    redelivered_df = (
        rows.groupBy(*keys)
        .agg(
            F.min("delivered_at").alias("_first"),
            F.max("delivered_at").alias("_latest"),
        )
        .filter(col("_first") < col("_latest"))
    )
    is_superseded = col("delivered_at") < col("_latest")
    versions_df = collapse_hot_key_duplicates(rows, keys) if bundled else rows
    if is_small(rows):
        return lookup_join(
            versions_df, redelivered_df, keys, "left_anti", is_superseded
        )
    redelivered_df = materialize(redelivered_df.drop("_first"), "redelivered")
    candidates_df, passthrough_df = BloomFilter.of_keys(redelivered_df, keys).split(
        versions_df
    )
    return passthrough_df.unionByName(
        lookup_join(candidates_df, redelivered_df, keys, "left_anti", is_superseded)
    )


def detect_changed_versions(
    deliveries_df: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    history_df: DataFrame | None = None,
) -> DataFrame:
    """Return the deliveries whose `tracked_columns` differ from the key's previous delivery, numbered in `version`.

    Rows with the same key and delivery must be identical. They are deduplicated first, so the window holds at most
    one row per key and delivery.

    Pass a previous result as `history_df` to run incrementally. The latest existing version of each delivered key
    is then also returned, with `is_new` false, and deliveries at or before that version are ignored.
    """
    columns = [*keys, *tracked_columns, "delivered_at"]
    key_window = Window.partitionBy(*keys)
    rows = (
        deliveries_df.select(*columns)
        .distinct()
        .withColumn("version", lit(None).cast("int"))
    )
    is_new = col("version").isNull()
    if history_df is not None:
        latest_versions_df = latest_per_key(
            semi_join(history_df, deliveries_df, keys), keys
        )
        rows = (
            rows.unionByName(latest_versions_df.select(*columns, "version"))
            .withColumn(
                "_known_at", F.max(when(~is_new, col("delivered_at"))).over(key_window)
            )
            .filter(
                ~is_new
                | col("_known_at").isNull()
                | (col("delivered_at") > col("_known_at"))
            )
        )
    ordered_window = key_window.orderBy("delivered_at")
    tracked_values = struct(*tracked_columns)
    first_version = coalesce(first("version").over(ordered_window), lit(1))
    return (
        rows.withColumn(
            "_repeats",
            tracked_values.eqNullSafe(lag(tracked_values).over(ordered_window)),
        )
        .filter(~col("_repeats"))
        .select(
            *columns,
            is_new.alias("is_new"),
            (first_version + row_number().over(ordered_window) - 1).alias("version"),
        )
    )


def with_validity(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the SCD Type 2 columns `valid_from`, `valid_to` (exclusive, null while current) and `is_current`."""
    next_start = lead("delivered_at").over(
        Window.partitionBy(*keys).orderBy("delivered_at")
    )
    periods_df = versions_df.withColumns(
        {"valid_from": col("delivered_at"), "valid_to": next_start}
    )
    return periods_df.withColumn("is_current", col("valid_to").isNull())


def get_high_water_mark(rows: DataFrame, column: str) -> datetime | None:
    """Return the maximum timestamp in a column, or None if there are no rows."""
    return collect_timestamp_aggregates(rows, F.max(column))[0]


def collect_timestamp_aggregates(
    rows: DataFrame, *aggregates: Column
) -> list[datetime | None]:
    """Compute timestamp aggregates over all rows in one pass and return them as UTC datetimes."""
    (result_row,) = rows.agg(*map(unix_micros, aggregates)).collect()
    return [
        None if micros is None else _EPOCH + timedelta(microseconds=micros)
        for micros in result_row
    ]


def is_after(column: str, high_water_mark: datetime | None) -> Column:
    """Match rows strictly after the high-water mark. If it is None, nothing has been loaded yet and all rows match."""
    return lit(True) if high_water_mark is None else col(column) > high_water_mark
