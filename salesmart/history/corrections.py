"""Track how late-arriving data and corrections affect previously reported sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    last_day,
    lead,
    max_by,
    struct,
    when,
)

from salesmart.functions.days import month_key, parse_utc_timestamp, utc_midnight
from salesmart.functions.values import (
    MONEY_TOTAL_TYPE,
    concat_matching_names,
    sum_money,
)
from salesmart.plans.sales import SALE_ID_COLUMNS, SALE_KEY, sale_versions
from salesmart.sources.feeds import Feeds
from salesmart.storage.export import export

# Fields compared by the change feed, mapped to their source columns.
_COMPARED_COLUMNS = {
    "date": "bought_date",
    "qty": "qty",
    "amount": "amount",
    "product": "product",
    "channel": "channel",
    "buyer": "buyer",
}


def write_sales_change_feed(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    since: str = "2024-07-01",
) -> DataFrame:
    """Write the net inserts and updates relative to the snapshot at `since` to `sales_changes`.

    Updates list their changed fields. Duplicate deliveries and reverted changes produce no rows.
    """
    is_before_cutoff = col("delivered_at") < parse_utc_timestamp(since)
    version = struct(
        *[col(column).alias(field) for field, column in _COMPARED_COLUMNS.items()]
    )
    sales = (
        sale_versions(Feeds(spark, feed_dir, strict=True))
        .groupBy(*SALE_KEY)
        .agg(
            max_by(version, when(is_before_cutoff, col("delivered_at"))).alias("old"),
            max_by(version, "delivered_at").alias("new"),
        )
    )
    is_update = col("old").isNotNull()
    change_flags = {
        field: ~col(f"old.{field}").eqNullSafe(col(f"new.{field}"))
        for field in _COMPARED_COLUMNS
    }
    changes = sales.filter(~col("old").eqNullSafe(col("new"))).select(
        *SALE_ID_COLUMNS,
        when(is_update, "update").otherwise("insert").alias("change"),
        when(is_update, concat_matching_names(change_flags)).alias("changed_fields"),
        *[
            col(f"{side}.{field}").alias(f"{side}_{field}")
            for field in ("date", "qty", "amount")
            for side in ("old", "new")
        ],
    )
    return export(changes, output_dir, "sales_changes")


def revenue_restatement(
    spark: SparkSession, feed_dir: str, closing_day: int = 6
) -> DataFrame:
    """Compare each month's sales and revenue as reported at month-end close with their current values.

    A month closes at 00:00 UTC on `closing_day` of the following month.
    """
    closed_at = utc_midnight(date_add(last_day("bought_date"), closing_day))
    replaced_at = col("replaced_at")
    versions = (
        sale_versions(Feeds(spark, feed_dir))
        .select(*SALE_KEY, "delivered_at", "bought_date", "amount")
        .distinct()
        .withColumn(
            "replaced_at",
            lead("delivered_at").over(
                Window.partitionBy(*SALE_KEY).orderBy("delivered_at")
            ),
        )
        .withColumns(
            {
                "is_current": replaced_at.isNull(),
                "was_reported": (col("delivered_at") < closed_at)
                & (replaced_at.isNull() | (replaced_at >= closed_at)),
            }
        )
    )
    monthly_totals = (
        versions.filter(
            col("bought_date").isNotNull() & (col("is_current") | col("was_reported"))
        )
        .groupBy("feed", month_key("bought_date").alias("bought_month"))
        .agg(
            count_if("was_reported").alias("reported_sales"),
            count_if("is_current").alias("current_sales"),
            sum_money(when(col("was_reported"), col("amount"))).alias(
                "reported_revenue"
            ),
            sum_money(when(col("is_current"), col("amount"))).alias("current_revenue"),
        )
    )
    return monthly_totals.withColumn(
        "restated_by",
        (col("current_revenue") - col("reported_revenue")).cast(MONEY_TOTAL_TYPE),
    )
