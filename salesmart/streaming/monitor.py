"""Streaming data quality monitoring for the sales feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, explode, sequence

from salesmart.functions.days import to_utc_date, utc_midnight
from salesmart.functions.values import valid_number_or_null
from salesmart.plans.sales import sale_versions
from salesmart.quality.deliveries import LATE_AFTER_DAYS, days_late
from salesmart.storage.table import open_output_table
from salesmart.streaming.runner import AVAILABLE_NOW, Trigger

_WINDOW_DAYS = 7


def monitor_deliveries(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    alert_percent: float = 1.0,
) -> DataFrame:
    """Maintain `delivery_quality`: invalid and late row counts per feed over a 7-day window that slides daily.

    A window has `alert` set if more than `alert_percent` percent of its rows have an invalid date or amount.
    Streaming state is one row of counters per feed and day, so no watermark is needed and no late rows are dropped.
    """
    amount = valid_number_or_null("delivered_amount")
    is_bad_date = col("bought_date").isNull()
    is_bad_amount = amount.isNull() | (amount <= 0)
    metrics = {
        "row_count": count("*"),
        "bad_dates": count_if(is_bad_date),
        "bad_amounts": count_if(is_bad_amount),
        "bad_rows": count_if(is_bad_date | is_bad_amount),
        "late_rows": count_if(days_late() > LATE_AFTER_DAYS),
    }
    daily_metrics_df = (
        sale_versions(trigger.streams(spark, feed_dir))
        .groupBy("feed", to_utc_date("delivered_at").alias("day"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )

    def aggregate_windows(daily_df: DataFrame) -> DataFrame:
        return (
            daily_df.withColumn(
                "start", explode(sequence(date_sub("day", _WINDOW_DAYS - 1), "day"))
            )
            .groupBy("feed", utc_midnight("start").alias("period_start"))
            .agg(*[F.sum(name).alias(name) for name in metrics])
            .withColumn(
                "alert", col("bad_rows") * 100 > col("row_count") * alert_percent
            )
        )

    table = open_output_table(spark, output_dir, "delivery_quality")
    table.create(aggregate_windows(daily_metrics_df).schema)
    trigger.run_batches(
        daily_metrics_df,
        lambda df: table.replace(aggregate_windows(df)),
        table.path,
        output_mode="complete",
    )
    return table.read()
