"""Sales time series. All windows run over daily or weekly aggregates, so their size is bounded by the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    get,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    trunc,
    weekday,
    when,
)

from salesmart.functions.days import in_calendar, quarter_key, week_key
from salesmart.functions.values import count_or_zero, money_or_zero, ratio
from salesmart.plans.matching import with_channel
from salesmart.plans.sales import get_current_sales, merged_totals, sale_totals
from salesmart.sources.feeds import Feeds
from salesmart.storage.scratch import materialize

_BASELINE_WEEKS = 8


def daily_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return daily sales per agent on a shared date spine, with rolling 7-day and quarter-to-date revenue."""
    daily_totals = materialize(
        _calendar_sales(Feeds(spark, feed_dir))
        .groupBy("agent_id", "date_value")
        .agg(*sale_totals()),
        "daily",
    )
    start_date, end_date = daily_totals.agg(
        F.min("date_value"), F.max("date_value")
    ).collect()[0]
    all_dates = explode(
        sequence(lit(start_date).cast("date"), lit(end_date).cast("date"))
    )
    date_spine = (
        daily_totals.select("agent_id").distinct().withColumn("date_value", all_dates)
    )

    rolling_7d_window = (
        Window.partitionBy("agent_id")
        .orderBy("date_value")
        .rowsBetween(-6, Window.currentRow)
    )
    qtd_window = Window.partitionBy("agent_id", quarter_key("date_value")).orderBy(
        "date_value"
    )
    return date_spine.join(daily_totals, ["agent_id", "date_value"], "left").select(
        "agent_id",
        "date_value",
        count_or_zero("sale_count").alias("sale_count"),
        money_or_zero("revenue").alias("revenue"),
        money_or_zero(F.sum("revenue").over(rolling_7d_window)).alias("revenue_7d"),
        money_or_zero(F.sum("revenue").over(qtd_window)).alias("revenue_qtd"),
    )


def weekly_year_over_year(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare each channel's weekly revenue with the same ISO week of the previous year."""
    feeds = Feeds(spark, feed_dir)
    week_start = trunc("date_value", "week").alias("first_day_of_week")
    feed_totals = (
        _calendar_sales(feeds)
        .groupBy(week_start, "feed", "channel")
        .agg(*sale_totals())
    )
    weekly_totals = (
        with_channel(feed_totals, feeds)
        .groupBy(
            week_key("first_day_of_week").alias("week_key"),
            "channel_name",
            "first_day_of_week",
        )
        .agg(*merged_totals())
        .drop("units")
    )
    prior_year_window = (
        Window.partitionBy("channel_name").orderBy("week_key").rangeBetween(-100, -100)
    )
    comparison = weekly_totals.withColumn(
        "prior_revenue", F.max("revenue").over(prior_year_window)
    )
    return comparison.withColumn("ratio", ratio("revenue", "prior_revenue"))


def daily_anomalies(
    spark: SparkSession, feed_dir: str, factor: int = 2, margin: int = 10
) -> DataFrame:
    """Flag the days on which a feed's sale count is a 'spike' or a 'drop'.

    The baseline is the median for the same weekday over the previous eight weeks. Either the count or the baseline
    must reach `factor` times the other plus `margin`, which avoids false positives on low-volume days.
    """
    counts = (
        _calendar_sales(Feeds(spark, feed_dir))
        .groupBy("feed", col("date_value").alias("sold_on"))
        .count()
    )
    gap_end = date_sub(
        lead("sold_on").over(Window.partitionBy("feed").orderBy("sold_on")), 1
    )
    gap_filled_counts = (
        counts.withColumn("until", coalesce(gap_end, "sold_on"))
        .withColumn("date_value", explode(sequence("sold_on", "until")))
        .withColumn(
            "sale_count",
            when(col("date_value") == col("sold_on"), col("count")).otherwise(0),
        )
    )
    weekday_window = Window.partitionBy("feed", weekday("date_value")).orderBy(
        "date_value"
    )
    prior_counts = sort_array(
        collect_list("sale_count").over(
            weekday_window.rowsBetween(-_BASELINE_WEEKS, -1)
        )
    )
    midpoint = _BASELINE_WEEKS // 2
    with_baseline = (
        gap_filled_counts.withColumn("earlier", prior_counts)
        .filter(size("earlier") == _BASELINE_WEEKS)
        .withColumn(
            "baseline", (get("earlier", midpoint - 1) + get("earlier", midpoint)) / 2
        )
    )
    count = col("sale_count")
    baseline = col("baseline")
    anomaly_type = when(count >= factor * baseline + margin, "spike").when(
        baseline >= factor * count + margin, "drop"
    )
    return with_baseline.select(
        "feed", "date_value", count, baseline, anomaly_type.alias("kind")
    ).dropna(subset="kind")


def _calendar_sales(feeds: Feeds) -> DataFrame:
    sales = get_current_sales(feeds).filter(in_calendar("bought_date"))
    return sales.withColumnRenamed("bought_date", "date_value")
