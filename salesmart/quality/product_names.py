"""Match product names in reseller sales to the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from salesmart.functions.text import comparable_text
from salesmart.operators.joins import lookup_join, anti_join, union_all
from salesmart.operators.similarity import join_similar
from salesmart.operators.versions import first_per_key, latest_per_key
from salesmart.plans.dimensions import get_current_products
from salesmart.plans.raw import read_flattened_feed
from salesmart.plans.sales import (
    RESELLER_FEEDS,
    SALE_KEY,
    conform,
    get_current_sales,
    sale_totals,
    with_parsed_values,
)
from salesmart.sources.feeds import Feeds
from salesmart.storage.scratch import materialize


def repair_product_names(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Suggest a fuzzy match for each reseller product name that matches no current product.

    Matching ignores case and extra whitespace. The suggestion is the closest name within an edit distance
    of two, with ties broken by the lowest product ID. It is null if no name is close enough.
    """
    feeds = Feeds(spark, feed_dir)
    products = get_current_products(feeds["products"]).filter("name IS NOT NULL")
    name_counts = (
        get_current_sales(feeds, RESELLER_FEEDS)
        .filter("product IS NOT NULL")
        .groupBy(col("product").alias("name"))
        .agg(count("*").alias("sale_count"))
    )
    normalized_name = comparable_text("name")
    unmatched = materialize(
        anti_join(name_counts, products, ["name"]).withColumn("typed", normalized_name),
        "unmatched",
    )
    catalog_names = products.groupBy(normalized_name.alias("meant")).agg(
        F.min("product_id").alias("product_id")
    )

    candidates = join_similar(
        unmatched.select("typed").distinct(), catalog_names, "typed", "meant"
    )
    best_matches = first_per_key(candidates, ["typed"], ["distance", "product_id"])
    suggestions = lookup_join(unmatched, best_matches, ["typed"])
    return suggestions.selectExpr(
        "name AS delivered_name", "sale_count", "product_id", "distance"
    )


def find_series_city_mismatches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List product names whose `series_city` in reseller sales differs from the matched product's city.

    Resellers send the city pictured on the product along with its name, but the lookup joins on name only.
    A mismatch means revenue is probably attributed to the wrong product and city. `better_product_id` is
    the product that matches on both name and city, if one exists.
    """
    feeds = Feeds(spark, feed_dir)
    reseller_sales = union_all(
        conform(feed, read_flattened_feed(feeds, feed.source), "series_city")
        for feed in RESELLER_FEEDS
    )
    totals = (
        latest_per_key(with_parsed_values(reseller_sales), SALE_KEY)
        .groupBy(col("product").alias("name"), "series_city")
        .agg(*sale_totals())
    )
    products = get_current_products(feeds["products"])
    by_name = first_per_key(products, ["name"], ["product_id"])
    by_name_and_city = products.groupBy("name", col("city").alias("series_city")).agg(
        F.min("product_id").alias("better_product_id")
    )
    mismatched = lookup_join(totals, by_name, ["name"], "inner").filter(
        "series_city != city"
    )
    return mismatched.join(
        by_name_and_city, ["name", "series_city"], "left"
    ).selectExpr(
        "name AS product_name",
        "series_city",
        "product_id",
        "city AS product_city",
        "better_product_id",
        "sale_count",
        "revenue",
    )
