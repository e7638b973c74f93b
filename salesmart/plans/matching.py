"""Dimension lookups for a sale's product, city, channel and agent.

The direct feed references dimension members by id, and reseller feeds by name. Keying each member by both lets
one join serve all three feeds. Channels, cities and agents are small and are broadcast after a
size check. Products grow with the business, so their join strategy is left to Spark.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from salesmart.operators.clustered import clustered_lookup
from salesmart.operators.joins import broadcast_if_small, lookup_join
from salesmart.operators.versions import first_per_key
from salesmart.plans import dimensions
from salesmart.plans.sales import DIRECT, SalesFeed, is_direct
from salesmart.sources.feeds import Feeds


class Lookups(NamedTuple):
    """Dimensions joined to sales during staging. Customers need no lookup because their key is a hash."""

    products: DataFrame
    channels: DataFrame
    agents: DataFrame

    @classmethod
    def from_feeds(cls, feeds: Feeds) -> Lookups:
        return cls(
            dimensions.product_dimension(feeds["products"], feeds["geo_cities"]),
            dimensions.channel_dimension(feeds["channels"]),
            dimensions.agent_dimension(feeds["resellers"]),
        )


def with_all_matches(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Join products and channels for the warehouse: an ambiguous name fans out to one row per match."""
    return join_by_id_or_name(
        _with_all_channel_matches(sales, lookups),
        _build_full_product_lookup(lookups),
        "product",
    )


def with_all_matches_clustered(
    feed: SalesFeed, sales: DataFrame, lookups: Lookups, partition_expr: Column
) -> DataFrame:
    """Like `with_all_matches` for a single feed, with rows clustered for a write partitioned by `partition_expr`."""
    products = (
        _build_full_product_lookup(lookups)
        .filter(col("by_id") == (feed == DIRECT))
        .drop("by_id")
    )
    return clustered_lookup(
        _with_all_channel_matches(sales, lookups), products, ["product"], partition_expr
    )


def with_first_matches(sales: DataFrame, feeds: Feeds) -> DataFrame:
    """Join product, city, channel and agent for reports: multiple matches resolve to the smallest id."""
    return with_agent(
        with_channel(with_city(with_product(sales, feeds), feeds), feeds), feeds
    )


def with_product(sales: DataFrame, feeds: Feeds, how: str = "left") -> DataFrame:
    """Add the columns of `build_product_lookup` to rows with a `feed` and a `product`, without fan-out."""
    return join_by_id_or_name(sales, build_product_lookup(feeds), "product", how)


def with_city(df: DataFrame, feeds: Feeds) -> DataFrame:
    """Join the geography dimension on `city`. Duplicate city names resolve to the smallest key."""
    cities = first_per_key(
        dimensions.geography_dimension(feeds["geo_cities"]),
        ["city_name"],
        ["geography_key"],
    )
    return lookup_join(
        df, broadcast_if_small(cities.selectExpr("*", "city_name AS city")), ["city"]
    )


def with_channel(sales: DataFrame, feeds: Feeds) -> DataFrame:
    """Add `channel_key`, `channel_name` and `channel_matches` to rows with a `feed` and a `channel`."""
    channels = _first_per_lookup_key(feeds["channels"], "channel").withColumnRenamed(
        "channel_id", "channel_key"
    )
    return join_by_id_or_name(sales, broadcast_if_small(channels), "channel")


def with_agent(df: DataFrame, feeds: Feeds) -> DataFrame:
    """Add `sales_agent_key`, `reseller_name` and `commission_pct` by `agent_id`; null for unknown agents."""
    return match_agents(df, dimensions.agent_dimension(feeds["resellers"]))


def match_agents(df: DataFrame, agents: DataFrame) -> DataFrame:
    """Join rows with an `agent_id` to the agent dimension."""
    return lookup_join(
        df,
        broadcast_if_small(
            agents.withColumnRenamed("original_reseller_id", "agent_id")
        ),
        ["agent_id"],
    )


def build_product_lookup(feeds: Feeds) -> DataFrame:
    """Build a lookup table that maps each product id and each product name to one current product.

    The product attributes are `product_id`, `product_name`, `city` and `price`. `product_matches` is the
    number of products that share the lookup key.
    """
    products = dimensions.get_current_products(feeds["products"])
    return _first_per_lookup_key(
        products.selectExpr("product_id", "name AS product_name", "city", "price"),
        "product",
    )


def join_by_id_or_name(
    sales: DataFrame,
    lookup: DataFrame,
    dimension: str,
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join sales to a 'product' or 'channel' lookup table: direct sales by id, reseller sales by name."""
    key_type_matches = col("by_id") == is_direct()
    return lookup_join(
        sales,
        lookup,
        [dimension],
        how,
        key_type_matches if condition is None else key_type_matches & condition,
    ).drop("by_id")


def _with_all_channel_matches(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Join all matching channels. Runs first so the product shuffle carries channel keys instead of names."""
    channels = lookups.channels.withColumnRenamed("original_channel_id", "channel_id")
    return join_by_id_or_name(
        sales, broadcast_if_small(_unpivot_lookup_keys(channels, "channel")), "channel"
    )


def _build_full_product_lookup(lookups: Lookups) -> DataFrame:
    products = lookups.products.selectExpr(
        "original_product_id AS product_id",
        "product_name",
        "geography_key",
        "product_price AS price",
    )
    return _unpivot_lookup_keys(products, "product")


def _unpivot_lookup_keys(members: DataFrame, dimension: str) -> DataFrame:
    return members.selectExpr(
        f"stack(2, true, CAST({dimension}_id AS string), false, {dimension}_name) AS (by_id, {dimension})",
        "*",
    )


def _first_per_lookup_key(members: DataFrame, dimension: str) -> DataFrame:
    min_by_exprs = [
        expr(f"min_by({name}, {dimension}_id) AS {name}") for name in members.columns
    ]
    return (
        _unpivot_lookup_keys(members, dimension)
        .groupBy(dimension, "by_id")
        .agg(*min_by_exprs, count("*").alias(f"{dimension}_matches"))
    )
