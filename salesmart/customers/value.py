"""Buyer lifetime value, RFM scoring and cohort retention. Each buyer is scoped to a single agent."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    min_by,
    months_between,
    nullifzero,
    posexplode,
    struct,
    trunc,
    when,
)

from salesmart.functions.days import CALENDAR_START_DATE, in_calendar, month_key
from salesmart.functions.values import MONEY_TOTAL_TYPE, ratio, sum_money
from salesmart.operators.ordered import compute_running_totals
from salesmart.plans.matching import with_channel
from salesmart.plans.sales import (
    BUYER_ID_COLUMNS,
    BUYER_KEY,
    get_current_sales,
    has_identified_buyer,
    merged_totals,
    sales_route,
    sale_totals,
)
from salesmart.sources.feeds import Feeds
from salesmart.storage.scratch import materialize

SCORING_DATE = date(2025, 1, 1)
_NUM_QUANTILES = 5


def lifetime_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Summarize each identified buyer's purchases: totals, active days, longest gap and most-used channel.

    Sales are pre-aggregated by day and channel, so even a hot key such as the walk-in account has at most
    one row per day and channel in its window partition.
    """
    feeds = Feeds(spark, feed_dir)
    previous_day = lag("bought_date").over(
        Window.partitionBy(*BUYER_KEY).orderBy("bought_date")
    )
    is_new_day = col("bought_date").isNotNull() & ~col("gap").eqNullSafe(0)
    per_channel = (
        with_channel(get_current_sales(feeds).filter(has_identified_buyer()), feeds)
        .groupBy(*BUYER_KEY, "bought_date", "channel_name")
        .agg(*sale_totals())
        .withColumn("gap", datediff("bought_date", previous_day))
        .groupBy(*BUYER_KEY, "channel_name")
        .agg(
            *merged_totals(),
            F.min("bought_date").alias("first_date"),
            F.max("bought_date").alias("last_date"),
            count_if(is_new_day).alias("active_days"),
            F.max(nullifzero("gap")).alias("longest_gap_days"),
        )
    )
    channel_sort_key = when(
        col("channel_name").isNotNull(), struct(-col("sale_count"), "channel_name")
    )
    return per_channel.groupBy(*BUYER_ID_COLUMNS).agg(
        *merged_totals(),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("active_days").alias("active_days"),
        F.max("longest_gap_days").alias("longest_gap_days"),
        min_by("channel_name", channel_sort_key).alias("main_channel"),
    )


def rfm_scores(
    spark: SparkSession, feed_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Score each buyer by quintile on recency, frequency and monetary value, from 1 (worst) to 5 (best)."""
    buyers = materialize(compute_rfm_metrics(Feeds(spark, feed_dir), as_of), "buyers")
    measures = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("revenue"),
    }
    return buyers.withColumns(_compute_quintile_scores(buyers, measures))


def cohort_retention(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by sales route and first purchase month."""
    buyer_months = (
        get_current_sales(Feeds(spark, feed_dir))
        .filter(has_identified_buyer() & in_calendar("bought_date"))
        .groupBy(*BUYER_KEY, trunc("bought_date", "month").alias("month"))
        .agg(F.sum("amount").alias("revenue"))
        .withColumn("first_month", F.min("month").over(Window.partitionBy(*BUYER_KEY)))
    )
    cohort_months = buyer_months.groupBy(
        sales_route().alias("route"), "first_month", "month"
    ).agg(count("*").alias("active_buyers"), sum_money("revenue").alias("revenue"))
    # Every buyer is active in their first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_buyers").over(
        Window.partitionBy("route", "first_month")
    )
    return cohort_months.select(
        "route",
        month_key("first_month").alias("cohort_month"),
        months_between("month", "first_month").cast("int").alias("months_since"),
        "active_buyers",
        cohort_size.alias("cohort_size"),
        ratio("active_buyers", cohort_size).alias("retention"),
        "revenue",
    )


def compute_rfm_metrics(feeds: Feeds, as_of: date) -> DataFrame:
    """Compute recency in days, distinct purchase days and revenue per identified buyer from sales before `as_of`."""
    in_period = col("bought_date").between(
        CALENDAR_START_DATE, as_of - timedelta(days=1)
    )
    return (
        get_current_sales(feeds)
        .filter(has_identified_buyer() & in_period)
        .groupBy(*BUYER_ID_COLUMNS)
        .agg(
            datediff(lit(as_of), F.max("bought_date")).alias("recency_days"),
            count_distinct("bought_date").alias("frequency"),
            sum_money("amount").alias("revenue"),
        )
    )


def _compute_quintile_scores(
    buyers: DataFrame, measures: dict[str, Column]
) -> dict[str, Column]:
    """Build a quintile score expression for each measure (higher is better) without ranking individual buyers.

    The four exact quintile boundaries come from cumulative counts over the distinct values.
    """
    values = array(*[measure.cast(MONEY_TOTAL_TYPE) for measure in measures.values()])
    histogram = (
        buyers.select(posexplode(values).alias("measure", "value"))
        .groupBy("measure", "value")
        .count()
    )
    cumulative, totals = compute_running_totals(
        histogram, ["measure", "value"], {"up_to": col("count")}
    )
    num_buyers = totals["up_to"] // len(measures)
    running_count = col("up_to") - col("measure").cast("long") * num_buyers
    boundary_exprs = [
        F.min(when(running_count * _NUM_QUANTILES >= q * num_buyers, col("value")))
        for q in range(1, _NUM_QUANTILES)
    ]
    boundaries = dict(
        cumulative.groupBy("measure").agg(array(*boundary_exprs)).collect()
    )
    return {
        name: sum(
            (
                (measure > boundary).cast("int")
                for boundary in boundaries.get(position, [])
            ),
            lit(1),
        )
        for position, (name, measure) in enumerate(measures.items())
    }
