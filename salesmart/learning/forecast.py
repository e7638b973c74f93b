"""Forecast daily sales counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    exp,
    explode,
    expr,
    lead,
    lit,
    sequence,
    when,
)

from salesmart.functions.days import CALENDAR_START_DATE
from salesmart.functions.values import count_or_zero, sum_counts
from salesmart.learning.linear import fit_linear
from salesmart.plans.sales import get_current_sales
from salesmart.sources.feeds import Feeds
from salesmart.storage.scratch import materialize

_BASELINE_DAYS = 28
# Half-life of the exponential decay used to estimate each agent's current sales level.
_LEVEL_HALF_LIFE_DAYS = 120
# Scale of the trend feature. A long unit strengthens the ridge penalty on the trend, keeping it near zero
# until there is enough history to distinguish trend from seasonality.
_TREND_UNIT_DAYS = 3650
_DAYS_PER_YEAR = 366

_THIRD_OF_MONTH = "month(date_value) * 3 - 3 + least((day(date_value) - 1) div 10, 2)"
_SEASONAL_FEATURES = {
    **{
        f"weekday_{day}": f"CAST(weekday(date_value) = {day} AS int)"
        for day in range(7)
    },
    **{
        f"season_{period}": f"CAST({_THIRD_OF_MONTH} = {period} AS int)"
        for period in range(36)
    },
}


def forecast_sales(
    spark: SparkSession,
    feed_dir: str,
    as_of: date = date(2024, 9, 30),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Forecast each agent's daily sales after `as_of`, alongside actuals and a 28-day mean baseline.

    Most resellers have too few sales to model individually, so a pooled Poisson model fits day-of-week
    effects, seasonality and trend across all agents. Its predictions are scaled by each agent's recent level.
    """
    daily_counts = materialize(
        get_current_sales(Feeds(spark, feed_dir))
        .filter(col("bought_date").between(CALENDAR_START_DATE, last_day))
        .groupBy("agent_id", col("bought_date").alias("date_value"))
        .agg(count("*").alias("sales")),
        "daily",
    )
    age_days = datediff(lit(as_of), "date_value")
    features = {name: expr(formula) for name, formula in _SEASONAL_FEATURES.items()} | {
        "trend": -age_days / _TREND_UNIT_DAYS
    }
    history = daily_counts.filter(age_days >= 0)

    pooled = materialize(
        _aggregate_daily_sales(history, as_of).withColumns(features), "pooled"
    )
    pooled_prediction = exp(
        fit_linear(pooled, list(features), "sales", "poisson").score()
    )

    recency_weight = F.pow(lit(0.5), age_days / _LEVEL_HALF_LIFE_DAYS)
    expected_total = (
        pooled.agg(F.round(F.sum(recency_weight * pooled_prediction), 6)).collect()[0][
            0
        ]
        or 1.0
    )
    agent_levels = history.groupBy("agent_id").agg(
        (
            F.sum((recency_weight * col("sales")).cast("decimal(28,9)")).cast("double")
            / expected_total
        ).alias("level"),
        (
            sum_counts(when(age_days < _BASELINE_DAYS, col("sales"))) / _BASELINE_DAYS
        ).alias("baseline"),
    )
    forecast_dates = agent_levels.withColumn(
        "date_value", explode(sequence(lit(as_of + timedelta(days=1)), lit(last_day)))
    )
    return (
        forecast_dates.join(
            daily_counts.filter(age_days < 0), ["agent_id", "date_value"], "left"
        )
        .withColumns(features)
        .select(
            "agent_id",
            "date_value",
            count_or_zero("sales").alias("actual"),
            "baseline",
            (col("level") * pooled_prediction).alias("forecast"),
        )
    )


def _aggregate_daily_sales(daily_counts: DataFrame, as_of: date) -> DataFrame:
    """Sum daily sales across all agents from the first sale to `as_of`, zero-filling missing dates.

    Gaps longer than a year aren't filled: they indicate a break in trading or a mistyped date rather than
    seasonality. The unpartitioned window holds at most one row per calendar day.
    """
    daily_totals = daily_counts.groupBy(col("date_value").alias("sold_on")).agg(
        F.sum("sales").alias("sales")
    )
    sold_on = col("sold_on")
    next_sale = coalesce(
        lead(sold_on).over(Window.orderBy(sold_on)), lit(as_of + timedelta(days=1))
    )
    fill_end = when(
        datediff(next_sale, sold_on) <= _DAYS_PER_YEAR, date_sub(next_sale, 1)
    ).otherwise(sold_on)
    date_spine = daily_totals.withColumn("until", fill_end).withColumn(
        "date_value", explode(sequence(sold_on, "until"))
    )
    return date_spine.selectExpr(
        "date_value", "IF(date_value = sold_on, sales, 0) AS sales"
    )
