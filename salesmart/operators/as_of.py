"""Helpers for as-of joins, which look up the value in effect on a given day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lead, struct

from salesmart.functions.days import to_utc_date
from salesmart.operators.versions import latest_per_key


def build_daily_periods(
    deliveries: DataFrame, key_col: str, value_col: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Build the validity periods of each key's values, from `from_day` (inclusive) to `to_day` (exclusive).

    Each day takes the value of the latest delivery on or before it. A key's periods cover all dates: the first
    has no start and a null value, and the last has no end, so a join on `period_contains` matches exactly one.
    Redelivering the same value starts no new period, so the period count is bounded by the days with real changes.
    """
    daily_latest = latest_per_key(
        deliveries.withColumn("day", to_utc_date("delivered_at")),
        [key_col, "day"],
        tiebreakers,
    )
    window = Window.partitionBy(key_col).orderBy("day")
    state = struct(value_col)
    changes = daily_latest.withColumn("previous", lag(state).over(window)).filter(
        ~state.eqNullSafe(col("previous"))
    )
    periods = changes.withColumn("next_day", lead("day").over(window)).selectExpr(
        key_col,
        "previous IS NULL AS is_first",
        f"stack(2, {value_col}, day, next_day, NULL, NULL, day) AS ({value_col}, from_day, to_day)",
    )
    return periods.filter("from_day IS NOT NULL OR is_first").drop("is_first")


def period_contains(day: str) -> Column:
    """Return a predicate that is true when a period from `build_daily_periods` contains `day`."""
    return expr(
        f"(from_day IS NULL OR from_day <= {day}) AND (to_day IS NULL OR {day} < to_day)"
    )
