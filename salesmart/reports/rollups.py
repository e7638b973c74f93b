"""Multidimensional sales aggregates and a denormalized wide table for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, grouping, when

from salesmart.functions.days import month_key, quarter_key
from salesmart.functions.keys import surrogate_key
from salesmart.functions.values import ratio, sum_counts, sum_money
from salesmart.operators.joins import broadcast_if_small, lookup_join
from salesmart.plans.dates import build_date_dimension
from salesmart.plans.dimensions import customer_dimension
from salesmart.plans.matching import (
    with_agent,
    with_channel,
    with_city,
    with_first_matches,
    with_product,
)
from salesmart.plans.raw import read_reseller_feeds
from salesmart.plans.sales import (
    BUYER_ID_COLUMNS,
    RESELLER_FEEDS,
    SALE_ID_COLUMNS,
    get_current_sales,
    get_dated_sales,
    has_identified_buyer,
    merged_totals,
    sale_totals,
)
from salesmart.sources.feeds import Feeds
from salesmart.storage.export import export
from salesmart.storage.table import Partitioning

_CHANNEL_COLUMNS = {"in_store": "in-store", "web": "web", "mobile_app": "mobile app"}
_GEOGRAPHY_LEVELS = ("region_name", "country_name", "geography_key")


def sales_cube(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Aggregate sales and count distinct buyers by every combination of quarter, agent and channel.

    `level` is a bitmask of the rolled-up dimensions: quarter (4), agent (2) and channel (1). Each buyer has
    one agent, so buyer counts are additive across agents and only four of the eight grouping sets need buyer IDs.
    """
    feeds = Feeds(spark, feed_dir)
    sales = with_channel(get_current_sales(feeds), feeds).withColumns(
        {
            "quarter_key": quarter_key("bought_date"),
            "buyer": when(has_identified_buyer(), col("buyer")),
        }
    )
    grouping_sets = [
        ["quarter_key", "channel_name"],
        ["quarter_key"],
        ["channel_name"],
        [],
    ]
    level = (grouping("quarter_key") * 4 + grouping("channel_name")).alias("level")
    per_buyer = sales.groupingSets(
        [[*BUYER_ID_COLUMNS, *keys] for keys in grouping_sets],
        *BUYER_ID_COLUMNS,
        *grouping_sets[0],
    ).agg(level, *sale_totals())
    group_keys = ["level", "quarter_key", "agent_id", "channel_name"]
    per_agent = per_buyer.groupBy(*group_keys).agg(
        *merged_totals(), count("buyer").alias("buyers")
    )
    stacked_levels = per_agent.selectExpr(
        "stack(2, level, agent_id, level + 2, NULL) AS (level, agent_id)",
        "* EXCEPT (level, agent_id)",
    )
    return stacked_levels.groupBy(*group_keys).agg(
        *merged_totals(), sum_counts("buyers").alias("buyers")
    )


def geography_rollup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Roll up sales from product city (level 3) to grand total (level 0), with each row's share of parent revenue.

    Sales are pre-aggregated by source product before any join to avoid skew from best sellers.
    """
    feeds = Feeds(spark, feed_dir)
    product_totals = (
        get_current_sales(feeds).groupBy("feed", "product").agg(*sale_totals())
    )
    depth = len(_GEOGRAPHY_LEVELS) - sum(
        grouping(column) for column in _GEOGRAPHY_LEVELS
    )
    geography_totals = (
        with_city(with_product(product_totals, feeds), feeds)
        .rollup(*_GEOGRAPHY_LEVELS)
        .agg(depth.alias("level"), *merged_totals())
    )

    # Explode each row into two window partitions: one with its siblings, and one as the parent of its children.
    hierarchy = geography_totals.withColumn(
        "parent_level", explode(array(col("level") - 1, col("level")))
    )
    parent_path = [
        when(col("parent_level") > index, col(column))
        for index, column in enumerate(_GEOGRAPHY_LEVELS)
    ]
    is_parent = col("parent_level") == col("level")
    parent_revenue = F.max(when(is_parent, col("revenue"))).over(
        Window.partitionBy("parent_level", *parent_path)
    )
    return (
        hierarchy.withColumn("share_of_parent", ratio("revenue", parent_revenue))
        .filter(~is_parent)
        .select(
            "level",
            *_GEOGRAPHY_LEVELS,
            "sale_count",
            "units",
            "revenue",
            "share_of_parent",
        )
    )


def channel_mix(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Pivot each feed's monthly revenue by channel and compute the online share."""
    feeds = Feeds(spark, feed_dir)
    month = month_key("bought_date").alias("bought_month")
    monthly_revenue = (
        get_dated_sales(feeds)
        .groupBy("feed", month, "channel")
        .agg(F.sum("amount").alias("revenue"))
    )
    channel_name = col("channel_name")
    conditions = {
        column: channel_name == channel for column, channel in _CHANNEL_COLUMNS.items()
    }
    conditions["other"] = channel_name.isNull() | ~channel_name.isin(
        *_CHANNEL_COLUMNS.values()
    )
    pivoted = (
        with_channel(monthly_revenue, feeds)
        .groupBy("feed", "bought_month")
        .agg(
            *[
                sum_money(when(condition, col("revenue"))).alias(column)
                for column, condition in conditions.items()
            ]
        )
    )
    online_revenue = col("web") + col("mobile_app")
    return pivoted.withColumn(
        "online_share",
        ratio(online_revenue, online_revenue + col("in_store") + col("other")),
    )


def commission_statements(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each reseller's monthly sales, refunds and commission due, partitioned by reseller."""
    feeds = Feeds(spark, feed_dir, strict=True)
    amount = col("amount")
    rate = col("commission_pct")
    monthly_totals = (
        get_dated_sales(feeds, RESELLER_FEEDS)
        .groupBy("agent_id", month_key("bought_date").alias("bought_month"))
        .agg(
            count("*").alias("sale_count"),
            sum_money(when(amount > 0, amount)).alias("gross"),
            sum_money(when(amount < 0, amount)).alias("refunds"),
            sum_money(amount).alias("revenue"),
        )
    )
    ytd_window = Window.partitionBy("agent_id", expr("bought_month div 100")).orderBy(
        "bought_month"
    )
    statements = with_agent(monthly_totals, feeds).select(
        col("agent_id").alias("reseller_id"),
        "bought_month",
        "reseller_name",
        "commission_pct",
        "sale_count",
        "gross",
        "refunds",
        "revenue",
        (rate * col("revenue").cast("double")).alias("commission_due"),
        (rate * F.sum("revenue").over(ytd_window).cast("double")).alias(
            "commission_ytd"
        ),
    )
    return export(
        statements,
        output_dir,
        "commission_statements",
        Partitioning("reseller", "reseller_id"),
    )


def export_wide_sales(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `wide_sales`, partitioned by year: one row per sale, with attributes from all six dimensions."""
    feeds = Feeds(spark, feed_dir, strict=True)
    customers = customer_dimension(
        feeds["direct_customers"], read_reseller_feeds(feeds), feeds["resellers"]
    )
    dates = build_date_dimension(spark).selectExpr(
        "date_value AS bought_date", "date_value", "week_key", "day_name"
    )

    # Join the two growing dimensions first, while rows are still narrow, as these joins may require a shuffle.
    sales = get_current_sales(feeds).withColumn(
        "customer_key", surrogate_key("agent_id", "buyer")
    )
    sales = lookup_join(
        sales,
        customers.select("customer_key", "customer_last_name", "customer_country"),
        ["customer_key"],
    )
    wide_sales = lookup_join(
        with_first_matches(sales, feeds), broadcast_if_small(dates), ["bought_date"]
    ).select(
        *SALE_ID_COLUMNS,
        "reseller_name",
        "channel_name",
        "product_name",
        "city_name",
        "country_name",
        "region_name",
        "customer_last_name",
        "customer_country",
        "date_value",
        "week_key",
        "day_name",
        "qty",
        "amount",
    )
    return export(
        wide_sales, output_dir, "wide_sales", Partitioning("year", "year(date_value)")
    )
