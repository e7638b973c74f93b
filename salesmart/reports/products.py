"""Product reports: top sellers by country, ABC classification and next-purchase analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, when

from salesmart.functions.values import (
    MONEY_TOTAL_TYPE,
    count_or_zero,
    money_or_zero,
    ratio,
)
from salesmart.operators.ordered import compute_running_totals, with_lag
from salesmart.operators.versions import top_per_key
from salesmart.plans.matching import with_city, with_product
from salesmart.plans.sales import (
    get_current_sales,
    get_dated_sales,
    has_identified_buyer,
    merged_totals,
    sale_totals,
)
from salesmart.sources.feeds import Feeds


def top_products_per_country(
    spark: SparkSession, feed_dir: str, count: int = 10
) -> DataFrame:
    """Return the top `count` products by revenue for each year and country pictured on the product."""
    feeds = Feeds(spark, feed_dir)
    year = F.year("bought_date").alias("year_key")
    yearly_totals = (
        get_dated_sales(feeds).groupBy(year, "feed", "product").agg(*sale_totals())
    )
    products = (
        with_city(with_product(yearly_totals, feeds, "inner"), feeds)
        .filter(col("country_name").isNotNull())
        .groupBy("year_key", "country_name", "product_id", "product_name")
        .agg(*merged_totals())
    )
    top_products = top_per_key(
        products, ["year_key", "country_name"], [desc("revenue"), "product_id"], count
    )
    return top_products.select(
        "year_key",
        "country_name",
        "rank",
        "product_id",
        "product_name",
        "revenue",
        "units",
    )


def abc_classes(
    spark: SparkSession, feed_dir: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products by cumulative revenue. Defaults: A (top 80%), B (next 15%), C (rest), D (revenue <= 0)."""
    feeds = Feeds(spark, feed_dir)
    product_totals = (
        get_current_sales(feeds).groupBy("feed", "product").agg(*sale_totals())
    )
    product_totals = (
        with_product(product_totals, feeds, "inner")
        .groupBy("product_id")
        .agg(*merged_totals())
    )
    products = (
        feeds["products"]
        .select("product_id")
        .distinct()
        .join(product_totals, "product_id", "left")
        .select(
            "product_id",
            count_or_zero("sale_count").alias("sale_count"),
            money_or_zero("revenue").alias("revenue"),
        )
    )
    revenue = col("revenue")
    has_revenue = revenue > 0
    ranked, grand_totals = compute_running_totals(
        products,
        [desc("revenue"), "product_id"],
        {"rank": lit(1), "earned": when(has_revenue, revenue).otherwise(0)},
    )
    total_revenue = lit(grand_totals["earned"]).cast(MONEY_TOTAL_TYPE)
    preceding_revenue_x100 = (col("earned") - revenue) * 100
    abc_class = (
        when(~has_revenue, "D")
        .when(preceding_revenue_x100 < total_revenue * a_percent, "A")
        .when(preceding_revenue_x100 < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        *products.columns,
        when(has_revenue, col("rank")).alias("rank"),
        when(has_revenue, ratio("earned", total_revenue)).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def products_bought_next(
    spark: SparkSession, feed_dir: str, count: int = 3
) -> DataFrame:
    """For each product, return the top `count` other products bought directly after it, by distinct buyers."""
    feeds = Feeds(spark, feed_dir)
    buyer_keys = ["buyer", "agent_id"]
    order_by = ["bought_date", "feed", "transaction_id"]
    sales = with_product(
        get_dated_sales(feeds).filter(has_identified_buyer()), feeds, "inner"
    )
    sales = sales.select(
        *buyer_keys, *order_by, col("product_id").alias("next_product_id")
    )
    transitions = (
        with_lag(sales, buyer_keys, order_by, "next_product_id", "product_id")
        .filter(col("product_id") != col("next_product_id"))
        .groupBy("product_id", "next_product_id")
        .agg(count_distinct(*buyer_keys).alias("buyers"))
    )
    top_transitions = top_per_key(
        transitions, ["product_id"], [desc("buyers"), "next_product_id"], count
    )
    return top_transitions.select("product_id", "rank", "next_product_id", "buyers")
