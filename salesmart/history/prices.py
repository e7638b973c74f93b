"""Point-in-time analysis of prices and commission rates. The fact table only reflects current values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    floor,
    lag,
    lit,
    sequence,
    unix_date,
    when,
)

from salesmart.functions.columns import ColumnOrName
from salesmart.functions.days import month_key, to_utc_date
from salesmart.functions.values import (
    MONEY_TOTAL_TYPE,
    count_or_zero,
    to_money,
    money_or_zero,
    sum_counts,
)
from salesmart.operators.as_of import build_daily_periods, period_contains
from salesmart.operators.joins import lookup_join
from salesmart.plans.dimensions import (
    PRODUCT_ATTRIBUTES,
    RESELLER_ATTRIBUTES,
    get_current_products,
    get_current_resellers,
    clean_products,
    clean_resellers,
)
from salesmart.plans.matching import join_by_id_or_name, build_product_lookup
from salesmart.plans.sales import (
    RESELLER_FEEDS,
    SALE_ID_COLUMNS,
    get_dated_sales,
    sale_totals,
)
from salesmart.sources.feeds import Feeds


def sales_at_list_price(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each sale's list price as of the sale date, the discount on that price, and the current price."""
    feeds = Feeds(spark, feed_dir)
    periods = build_daily_periods(
        clean_products(feeds["products"]), "product_id", "price", PRODUCT_ATTRIBUTES
    )
    periods = periods.withColumn("list_price", to_money("price")).drop("price")
    # Join products to their price periods first so that the sales are joined only once.
    price_lookup = build_product_lookup(feeds).join(periods, "product_id")
    sales = join_by_id_or_name(
        get_dated_sales(feeds),
        price_lookup,
        "product",
        "inner",
        period_contains("bought_date"),
    )
    return sales.select(
        *SALE_ID_COLUMNS,
        "product_id",
        "list_price",
        to_money("price").alias("current_price"),
        (col("qty") * col("list_price") - col("amount"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("discount"),
    )


def commission_restatement(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare each known reseller's monthly commission at the current rate and at the rate as of each sale date."""
    feeds = Feeds(spark, feed_dir)
    periods = build_daily_periods(
        clean_resellers(feeds["resellers"]),
        "reseller_id",
        "commission_pct",
        RESELLER_ATTRIBUTES,
    )
    current_rates = get_current_resellers(feeds["resellers"]).selectExpr(
        "reseller_id", "commission_pct AS rate_today"
    )
    rates = periods.withColumnRenamed("commission_pct", "rate_in_force").join(
        current_rates, "reseller_id"
    )

    sales = get_dated_sales(feeds, RESELLER_FEEDS)
    daily_sales = sales.groupBy(
        col("agent_id").alias("reseller_id"), "bought_date"
    ).agg(*sale_totals())
    daily_sales = lookup_join(
        daily_sales, rates, ["reseller_id"], "inner", period_contains("bought_date")
    )

    def sum_commission(rate_column: str) -> Column:
        return coalesce(
            F.sum(col(rate_column) * col("revenue").cast("double")), lit(0.0)
        )

    return daily_sales.groupBy(
        "reseller_id", month_key("bought_date").alias("bought_month")
    ).agg(
        sum_counts("sale_count").alias("sale_count"),
        sum_counts(when(col("rate_in_force").isNull(), col("sale_count"))).alias(
            "unrated_sales"
        ),
        sum_commission("rate_today").alias("commission_current"),
        sum_commission("rate_in_force").alias("commission_in_force"),
    )


def price_change_effect(
    spark: SparkSession, feed_dir: str, days: int = 28
) -> DataFrame:
    """Compare a product's units and revenue over the `days` days before and after each list price change.

    The change date counts as after. The range join uses bins of `days` days, so each change joins only to
    sales in three adjacent bins, regardless of the length of the sales history or the number of price changes.
    """
    feeds = Feeds(spark, feed_dir)
    change_key = ["product_id", "changed_at"]
    changes = (
        get_current_products(feeds["products"], per_delivery=True)
        .select(
            "product_id",
            col("delivered_at").alias("changed_at"),
            to_money("price").alias("new_price"),
        )
        .withColumn(
            "old_price",
            lag("new_price").over(
                Window.partitionBy("product_id").orderBy("changed_at")
            ),
        )
        .filter("old_price != new_price")
    )

    def get_bin(day: ColumnOrName) -> Column:
        return floor(unix_date(day) / days)

    change_date = to_utc_date("changed_at")
    adjacent_bins = explode(
        sequence(get_bin(change_date) - 1, get_bin(change_date) + 1)
    )
    change_lookup = (
        build_product_lookup(feeds)
        .join(changes, "product_id")
        .withColumn("block", adjacent_bins)
    )
    sales = join_by_id_or_name(
        get_dated_sales(feeds),
        change_lookup,
        "product",
        "inner",
        col("block") == get_bin("bought_date"),
    )

    offset = datediff("bought_date", change_date)
    periods = {
        "before": offset.between(-days, -1),
        "after": offset.between(0, days - 1),
    }
    period_totals = sales.groupBy(*change_key).agg(
        *[
            F.sum(when(in_period, col("qty"))).alias(f"units_{period}")
            for period, in_period in periods.items()
        ],
        *[
            F.sum(when(in_period, col("amount"))).alias(f"revenue_{period}")
            for period, in_period in periods.items()
        ],
    )
    return changes.join(period_totals, change_key, "left").select(
        *change_key,
        "old_price",
        "new_price",
        *[
            count_or_zero(f"units_{period}").alias(f"units_{period}")
            for period in periods
        ],
        *[
            money_or_zero(f"revenue_{period}").alias(f"revenue_{period}")
            for period in periods
        ],
    )
