"""Conform the three sales feeds to the common schema used by staging, reports and models.

A sale is identified by `feed`, `agent_id` (0 for direct sales) and `transaction_id`. `buyer`, `product` and
`channel` are strings: ids in the direct feed, and an email or a name in the reseller feeds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from salesmart.functions.values import (
    to_money,
    parse_iso_date,
    valid_qty_or_null,
    sum_counts,
    sum_money,
)
from salesmart.operators.joins import union_all
from salesmart.operators.versions import latest_per_key
from salesmart.plans.dimensions import DIRECT_AGENT
from salesmart.plans.raw import read_flattened_feed
from salesmart.plans.stored_sales import STORED_SALES_SETTING, StoredSales
from salesmart.sources.feeds import Feeds


@dataclass(frozen=True)
class SalesFeed:
    """One of the three sales feeds. Resellers assign their own transaction ids, so they need a composite key."""

    label: str
    source: str
    keys: tuple[str, ...]


DIRECT = SalesFeed("direct", "direct_sales", ("transaction_id",))
TYPE1 = SalesFeed("type1", "reseller_type1_sales", ("transaction_id", "reseller_id"))
TYPE2 = SalesFeed("type2", "reseller_type2_sales", ("transaction_id", "reseller_id"))
SALES_FEEDS = (DIRECT, TYPE1, TYPE2)
RESELLER_FEEDS = (TYPE1, TYPE2)

# Columns that identify a sale and a buyer, in output order.
SALE_ID_COLUMNS = ("feed", "agent_id", "transaction_id")
BUYER_ID_COLUMNS = ("agent_id", "buyer")

# The same columns ordered for shuffles: sorting is much faster with a high-cardinality column first.
SALE_KEY = ("transaction_id", "agent_id", "feed")
BUYER_KEY = ("buyer", "agent_id")

_DIRECT_COLUMNS = (
    f"CAST({DIRECT_AGENT} AS bigint) AS agent_id",
    "transaction_id",
    "CAST(customer_id AS string) AS buyer",
    "product_id AS product",
    "CAST(channel_id AS string) AS channel",
    "qty",
    "amount",
    "bought_date AS date_text",
)
_RESELLER_COLUMNS = (
    "reseller_id AS agent_id",
    "transaction_id",
    "customer_email AS buyer",
    "product_name AS product",
    "sales_channel AS channel",
    "quantity AS qty",
    "total_amount AS amount",
    "created_date AS date_text",
)


def conform(feed: SalesFeed, df: DataFrame, *extra_columns: str) -> DataFrame:
    """Map a flattened sales feed to the common schema, without parsing its values."""
    columns = _DIRECT_COLUMNS if feed == DIRECT else _RESELLER_COLUMNS
    return df.selectExpr(
        f"'{feed.label}' AS feed", *columns, "delivered_at", *extra_columns
    )


def with_parsed_values(conformed: DataFrame) -> DataFrame:
    """Parse `bought_date`, validate `qty` and convert `amount` to the money type in conformed rows.

    The original values are kept in `date_text`, `delivered_qty` and `delivered_amount`.
    """
    return conformed.withColumnsRenamed(
        {"qty": "delivered_qty", "amount": "delivered_amount"}
    ).withColumns(
        {
            "bought_date": parse_iso_date("date_text"),
            "qty": valid_qty_or_null("delivered_qty"),
            "amount": to_money("delivered_amount"),
        }
    )


def delivered_sales(
    feeds: Feeds, sources: Sequence[SalesFeed] = SALES_FEEDS
) -> DataFrame:
    """Return all delivered rows of the sales feeds in the common schema."""
    return union_all(
        conform(feed, read_flattened_feed(feeds, feed.source)) for feed in sources
    )


def sale_versions(
    feeds: Feeds, sources: Sequence[SalesFeed] = SALES_FEEDS
) -> DataFrame:
    """Return all delivered rows of the sales feeds in the common schema, with parsed values."""
    return with_parsed_values(delivered_sales(feeds, sources))


def get_current_sales(
    feeds: Feeds, sources: Sequence[SalesFeed] = SALES_FEEDS, whole_rows: bool = False
) -> DataFrame:
    """Deduplicate sales, returning the latest version of each.

    This takes one shuffle, of only the columns used downstream. Duplicates are dropped before the shuffle.
    Set `whole_rows` when all columns are needed: only the keys and the sales with multiple rows are then shuffled.
    If a stored sales directory is set in the session config, only deliveries after its high-water mark are ranked.
    """
    if base_dir := feeds.spark.conf.get(STORED_SALES_SETTING, None):
        return union_all(
            get_stored_sales(feeds, feed, base_dir).current() for feed in sources
        )
    return latest_per_key(
        sale_versions(feeds, sources), SALE_KEY, few_repeats=whole_rows
    )


def get_stored_sales(feeds: Feeds, feed: SalesFeed, base_dir: str) -> StoredSales:
    """Return the snapshot of one feed's current sales stored under `base_dir`."""
    return StoredSales(
        f"{base_dir}/current_{feed.source}", feeds, sale_versions(feeds, [feed])
    )


def get_dated_sales(
    feeds: Feeds, sources: Sequence[SalesFeed] = SALES_FEEDS
) -> DataFrame:
    """Return the current sales that have a valid date."""
    return get_current_sales(feeds, sources).filter("bought_date IS NOT NULL")


def is_direct() -> Column:
    """Return whether a row comes from the direct feed."""
    return col("feed") == DIRECT.label


def has_identified_buyer() -> Column:
    """Return whether a sale's buyer is identified by a customer id or by an email containing '@'."""
    return col("buyer").isNotNull() & (is_direct() | col("buyer").contains("@"))


def sales_route() -> Column:
    """Classify a sale as 'direct' or 'reseller' based on its agent."""
    return when(col("agent_id") == DIRECT_AGENT, "direct").otherwise("reseller")


def sale_totals() -> list[Column]:
    """Return aggregate expressions for `sale_count`, `units` and `revenue`."""
    return [
        count("*").alias("sale_count"),
        sum_counts("qty").alias("units"),
        sum_money("amount").alias("revenue"),
    ]


def merged_totals() -> list[Column]:
    """Return aggregate expressions that roll up previously computed `sale_totals`."""
    return [
        sum_counts("sale_count").alias("sale_count"),
        sum_counts("units").alias("units"),
        sum_money("revenue").alias("revenue"),
    ]
