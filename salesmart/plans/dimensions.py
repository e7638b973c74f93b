"""Dimensions built from source feeds. Each builder accepts source rows from a feed or from the raw layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from salesmart.functions.keys import customer_key, surrogate_key
from salesmart.functions.values import valid_number_or_null
from salesmart.operators.joins import broadcast_if_small, lookup_join
from salesmart.operators.versions import latest_per_key

# The sales agent dimension member that represents the company's direct sales.
DIRECT_AGENT = 0
DIRECT_AGENT_NAME = "Direct Sales"

# Source attributes of products and resellers. They also break ties within a delivery, in ascending order.
PRODUCT_ATTRIBUTES = ("name", "city", "price")
RESELLER_ATTRIBUTES = ("reseller_name", "commission_pct")

# Maps each PII column of the customer dimension to its source column in the direct customer feed.
CUSTOMER_PII_COLUMNS = {
    "customer_first_name": "first_name",
    "customer_last_name": "last_name",
    "customer_email": "email",
    "customer_phone": "phone_number",
    "customer_address": "address",
    "customer_city": "city",
    "customer_country": "country",
    "customer_postal_code": "postal_code",
}


def product_key() -> Column:
    """Return the surrogate key for `product_id`, or null if no product was matched."""
    return when(col("product_id").isNotNull(), surrogate_key("product_id"))


def clean_products(products: DataFrame) -> DataFrame:
    """Replace invalid prices with null, keeping all product rows."""
    return products.withColumn("price", valid_number_or_null("price"))


def clean_resellers(resellers: DataFrame) -> DataFrame:
    """Replace invalid commission rates with null, keeping all reseller rows."""
    return resellers.withColumn(
        "commission_pct", valid_number_or_null("commission_pct")
    )


def get_current_products(products: DataFrame, per_delivery: bool = False) -> DataFrame:
    """Return the latest cleaned record for each product, or one per product and delivery if `per_delivery` is set."""
    keys = ["product_id", "delivered_at"] if per_delivery else ["product_id"]
    return latest_per_key(clean_products(products), keys, PRODUCT_ATTRIBUTES)


def get_current_resellers(resellers: DataFrame) -> DataFrame:
    """Return the latest cleaned record for each reseller."""
    return latest_per_key(
        clean_resellers(resellers), ["reseller_id"], RESELLER_ATTRIBUTES
    )


def channel_dimension(channels: DataFrame) -> DataFrame:
    """Build the channel dimension, keyed by source id. Unexpected names are kept for the data tests to report."""
    return channels.selectExpr(
        "channel_id AS channel_key", "channel_id AS original_channel_id", "channel_name"
    )


def geography_dimension(cities: DataFrame) -> DataFrame:
    """Build the geography dimension from the city list, keyed by source id."""
    return cities.selectExpr(
        "id AS geography_key",
        "cityname AS city_name",
        "countryname AS country_name",
        "regionname AS region_name",
    )


def product_dimension(products: DataFrame, cities: DataFrame) -> DataFrame:
    """Return current products with the key of the city each depicts, using the lowest key if cities share a name."""
    city_keys_df = cities.groupBy(col("cityname").alias("city")).agg(
        F.min("id").alias("geography_key")
    )
    return lookup_join(
        get_current_products(products), broadcast_if_small(city_keys_df), ["city"]
    ).select(
        product_key().alias("product_key"),
        col("product_id").alias("original_product_id"),
        col("name").alias("product_name"),
        "geography_key",
        col("price").alias("product_price"),
    )


def agent_dimension(resellers: DataFrame) -> DataFrame:
    """Return current resellers plus the direct sales agent, whose commission is null rather than 0."""
    direct_agent_df = resellers.sparkSession.range(1, numPartitions=1).select(
        lit(DIRECT_AGENT).cast("long").alias("reseller_id"),
        lit(DIRECT_AGENT_NAME).alias("reseller_name"),
    )
    agents_df = get_current_resellers(resellers).unionByName(
        direct_agent_df, allowMissingColumns=True
    )
    return agents_df.selectExpr(
        "reseller_id AS sales_agent_key",
        "reseller_id AS original_reseller_id",
        "reseller_name",
        "commission_pct",
    )


def customer_dimension(
    customers: DataFrame, reseller_sales: DataFrame, resellers: DataFrame
) -> DataFrame:
    """Union direct and reseller customers into one dimension, with one row per customer and sales agent."""
    direct_customers_df = latest_per_key(
        customers, ["customer_id"], few_repeats=True
    ).select(
        surrogate_key(lit(DIRECT_AGENT), "customer_id").alias("customer_key"),
        col("customer_id").alias("original_customer_id"),
        *[
            col(source_name).alias(target_name)
            for target_name, source_name in CUSTOMER_PII_COLUMNS.items()
        ],
        lit(DIRECT_AGENT).cast("long").alias("sales_agent_key"),
    )
    reseller_customers_df = reseller_customers(reseller_sales, resellers).drop(
        "first_seen", "last_seen"
    )
    return direct_customers_df.unionByName(
        reseller_customers_df, allowMissingColumns=True
    )


def reseller_customers(reseller_sales: DataFrame, resellers: DataFrame) -> DataFrame:
    """Derive one customer per reseller and exact email, since resellers don't provide customer ids.

    Each attribute takes its minimum across all deliveries. This is independent of row order and allows partial
    aggregation before the shuffle, which matters for guest accounts with a large share of a reseller's sales.
    """
    key = customer_key(reseller_sales, "reseller_id", "customer_email")
    customers_df = reseller_sales.groupBy(key.alias("customer_key"), "reseller_id").agg(
        *[F.min(column).alias(column) for column in CUSTOMER_PII_COLUMNS],
        F.min("delivered_at").alias("first_seen"),
        F.max("delivered_at").alias("last_seen"),
    )
    agent_keys_df = resellers.selectExpr(
        "reseller_id", "reseller_id AS sales_agent_key"
    ).distinct()
    return lookup_join(
        customers_df, broadcast_if_small(agent_keys_df), ["reseller_id"]
    ).select(
        "customer_key",
        *CUSTOMER_PII_COLUMNS,
        "sales_agent_key",
        "first_seen",
        "last_seen",
    )
