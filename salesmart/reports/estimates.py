"""Approximate aggregations using fixed-size sketches. Only sketches are shuffled, not the underlying values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring,
    year,
)

from salesmart.functions.days import month_key
from salesmart.operators.frequent import most_frequent
from salesmart.plans.sales import (
    BUYER_ID_COLUMNS,
    get_dated_sales,
    delivered_sales,
    has_identified_buyer,
    sales_route,
)
from salesmart.sources.feeds import Feeds
from salesmart.storage.table import publish

# 2^14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# A quantile's rank error is at most 1/2000 of the group size.
_QUANTILE_ACCURACY = 2000


def estimate_distinct_buyers(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches per route and month to `buyer_sketches` and estimate distinct buyers from them."""
    sketches = (
        get_dated_sales(Feeds(spark, feed_dir, strict=True))
        .filter(has_identified_buyer())
        .groupBy(
            sales_route().alias("route"), month_key("bought_date").alias("bought_month")
        )
        .agg(
            count("*").alias("sale_count"),
            hll_sketch_agg(concat_ws("-", *BUYER_ID_COLUMNS), _HLL_REGISTER_BITS).alias(
                "sketch"
            ),
        )
    )
    return count_buyers_by_period(publish(sketches, output_dir, "buyer_sketches"))


def count_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Count sales and estimate distinct buyers per route for each month (yyyyMM), each year (yyyy) and 'all'."""
    month = format_string("%06d", "bought_month")
    return (
        sketches.withColumn(
            "period", explode(array(month, substring(month, 1, 4), lit("all")))
        )
        .groupBy("route", "period")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def estimate_amount_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each agent's sale amounts per year."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "amount", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        get_dated_sales(Feeds(spark, feed_dir))
        .filter(col("amount").isNotNull())
        .groupBy("agent_id", year("bought_date").alias("year_key"))
        .agg(
            count("*").alias("sale_count"),
            F.min("amount").alias("min_amount"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
            F.max("amount").alias("max_amount"),
        )
    )


def estimate_heavy_hitters(
    spark: SparkSession, feed_dir: str, share: float = 0.01
) -> DataFrame:
    """List the buyers and products that appear in at least `share` of a feed's rows, using a single scan.

    The threshold is lowered to 75% of `share` so that sketch error causes no false negatives.
    """
    min_share = share * 0.75
    sales = delivered_sales(Feeds(spark, feed_dir))
    return (
        most_frequent(sales, "feed", ["buyer", "product"], math.ceil(1 / min_share))
        .selectExpr(
            "feed",
            "stack(2, 'buyer', buyer, 'product', product) AS (key_kind, frequent)",
            "total",
        )
        .selectExpr(
            "feed",
            "key_kind",
            "inline(frequent) AS (key_value, estimated_rows)",
            "total AS feed_rows",
        )
        .filter(
            col("key_value").isNotNull()
            & (col("estimated_rows") >= col("feed_rows") * min_share)
        )
    )
