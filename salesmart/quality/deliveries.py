"""Sales delivery audits: change logs, delivery latency, and source-to-fact reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from salesmart.functions.days import to_utc_date, whole_hours_between
from salesmart.functions.values import to_money, sum_counts, sum_money
from salesmart.operators.joins import union_all
from salesmart.operators.packed_keys import aggregate_by_keys
from salesmart.operators.versions import first_per_key
from salesmart.plans.matching import with_channel, with_product
from salesmart.plans.sales import (
    RESELLER_FEEDS,
    SALE_KEY,
    SALES_FEEDS,
    SalesFeed,
    get_current_sales,
    sale_versions,
)
from salesmart.sources.feeds import Feeds
from salesmart.storage.drift import leaf_types

LATE_AFTER_DAYS = 7

_FEED_AGENT_KEY = ["feed", "agent_id"]


def days_late() -> Column:
    """Return the number of days from a sale's date to its UTC delivery date."""
    return datediff(to_utc_date("delivered_at"), "bought_date")


def delivery_change_log(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the inserted, changed and unchanged sales and the duplicate rows in each delivery."""
    feeds = Feeds(spark, feed_dir)
    return union_all(
        _build_change_log(feed, feeds[feed.source]) for feed in SALES_FEEDS
    )


def overwritten_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report the reseller sales and revenue that an upsert keyed only on transaction id would lose.

    Resellers assign transaction ids independently, so such an upsert keeps only the sales in the latest
    delivery containing each id. This is why the staging key includes the reseller.
    """
    sales = get_current_sales(Feeds(spark, feed_dir), RESELLER_FEEDS)
    transaction_window = Window.partitionBy(
        "transaction_id", "feed"
    )  # At most one row per reseller.
    is_overwritten = col("delivered_at") < F.max("delivered_at").over(
        transaction_window
    )
    return (
        sales.withColumn("lost", is_overwritten)
        .groupBy(*_FEED_AGENT_KEY)
        .agg(
            count("*").alias("sale_count"),
            count_if(~col("lost")).alias("kept_sales"),
            count_if("lost").alias("lost_sales"),
            sum_money(when(col("lost"), col("amount"))).alias("lost_revenue"),
        )
    )


def reconcile_feeds_with_fact(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reconcile delivered rows with the resulting fact rows and revenue, per feed and agent.

    Each row is counted as superseded, a duplicate, or a current sale. Duplicates and fan-out from ambiguous
    product or channel names inflate the fact table's row count and revenue.
    """
    latest_row_count = col("copies")
    fact_row_count = col("fact_rows")
    return (
        count_rows_per_sale(Feeds(spark, feed_dir))
        .groupBy(*_FEED_AGENT_KEY)
        .agg(
            F.sum("delivered_rows").alias("delivered_rows"),
            F.sum(col("delivered_rows") - latest_row_count).alias("superseded_rows"),
            F.sum(latest_row_count - 1).alias("copy_rows"),
            count("*").alias("sale_count"),
            F.sum(fact_row_count - latest_row_count).alias("fanout_rows"),
            F.sum(fact_row_count).alias("fact_rows"),
            sum_money("amount").alias("sale_revenue"),
            sum_money(col("amount") * fact_row_count).alias("fact_revenue"),
        )
    )


def count_rows_per_sale(feeds: Feeds) -> DataFrame:
    """Return each current sale with its row counts: `delivered_rows`, `copies` (latest delivery) and `fact_rows`.

    Duplicates are aggregated before the shuffle, so a sale's window has one row per delivery.
    """
    latest_first_window = Window.partitionBy(*SALE_KEY).orderBy(desc("delivered_at"))
    unbounded_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sales = (
        sale_versions(feeds)
        .groupBy(*SALE_KEY, "delivered_at", "product", "channel", "amount")
        .agg(count("*").alias("copies"))
        .withColumns(
            {
                "delivered_rows": F.sum("copies").over(unbounded_window),
                "age": row_number().over(latest_first_window),
            }
        )
        .filter("age = 1")
    )
    fanout_factor = coalesce("product_matches", lit(1)) * coalesce(
        "channel_matches", lit(1)
    )
    return with_channel(with_product(sales, feeds), feeds).withColumn(
        "fact_rows", col("copies") * fanout_factor
    )


def compute_fact_control_totals(fact: DataFrame) -> DataFrame:
    """Compute a fact table's row count, distinct key count and revenue per agent and month, for comparing two loads."""
    month = expr("CAST(bought_date_key div 100 AS int)").alias("bought_month")
    totals_per_key = aggregate_by_keys(
        fact.select("sales_key", "sales_agent_key", month, "total_amount"),
        ["sales_key", "sales_agent_key", "bought_month"],
        count("*").alias("rows"),
        F.sum(to_money("total_amount")).alias("revenue"),
    )
    return totals_per_key.groupBy("sales_agent_key", "bought_month").agg(
        sum_counts("rows").alias("row_count"),
        count("sales_key").alias("key_count"),
        sum_money("revenue").alias("revenue"),
    )


def delivery_lags(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report the days from sale to first delivery and the longest gap between deliveries, per feed and agent.

    The percentiles are exact. They are computed from a histogram of whole days to avoid sorting the sales.
    """
    versions = sale_versions(Feeds(spark, feed_dir))
    agent_window = Window.partitionBy(*_FEED_AGENT_KEY)
    histogram = (
        first_per_key(versions, SALE_KEY, ["delivered_at"])
        .groupBy(*_FEED_AGENT_KEY, days_late().alias("lag"))
        .agg(count("*").alias("sales"), count("bought_date").alias("dated"))
        .withColumns(
            {
                "up_to": F.sum("dated").over(agent_window.orderBy("lag")),
                "all": F.sum("dated").over(agent_window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("all") * percent, col("lag")))

    lag_stats = histogram.groupBy(*_FEED_AGENT_KEY).agg(
        F.sum("sales").alias("sale_count"),
        percentile(50).alias("median_lag"),
        percentile(95).alias("p95_lag"),
        sum_counts(when(col("lag") > LATE_AFTER_DAYS, col("sales"))).alias(
            "late_sales"
        ),
    )
    previous_delivery = lag("delivered_at").over(agent_window.orderBy("delivered_at"))
    gap_stats = (
        versions.select(*_FEED_AGENT_KEY, "delivered_at")
        .distinct()
        .withColumn("gap", whole_hours_between(previous_delivery, "delivered_at"))
        .groupBy(*_FEED_AGENT_KEY)
        .agg(
            F.max("delivered_at").alias("last_delivery"),
            F.max("gap").alias("longest_gap_hours"),
        )
    )
    return lag_stats.join(gap_stats, _FEED_AGENT_KEY)


def _build_change_log(feed: SalesFeed, df: DataFrame) -> DataFrame:
    # Nested fields are compared individually, so a null struct equals a struct whose fields are all null.
    flattened = df.select(
        *[col(name).alias(name.replace(".", "_")) for name in leaf_types(df.schema)]
    )
    content = struct(
        *[
            name
            for name in flattened.columns
            if name not in (*feed.keys, "delivered_at")
        ]
    )
    previous_content = lag("content").over(
        Window.partitionBy(*feed.keys).orderBy("delivered_at")
    )
    versions = (
        flattened.groupBy(*flattened.columns)
        .agg(count("*").alias("count"), content.alias("content"))
        .withColumn("same_as_before", col("content") == previous_content)
    )
    return versions.groupBy(lit(feed.label).alias("feed"), "delivered_at").agg(
        F.sum("count").alias("row_count"),
        F.sum(col("count") - 1).alias("copy_rows"),
        count_if(col("same_as_before").isNull()).alias("inserted"),
        count_if(~col("same_as_before")).alias("changed"),
        count_if("same_as_before").alias("unchanged"),
    )
