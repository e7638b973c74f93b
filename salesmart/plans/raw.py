"""Raw layer: all delivered rows, flattened and with a load timestamp."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from salesmart.functions.values import valid_qty_or_null
from salesmart.sources.feeds import Feeds, is_incremental_feed

# Maps columns of the flat reseller format to fields of the nested format's customer struct.
_CUSTOMER_FIELDS = {
    "customer_first_name": "firstname",
    "customer_last_name": "lastname",
    "customer_email": "email",
    "customer_phone": "phone",
    "customer_address": "address",
    "customer_city": "city",
    "customer_country": "country",
    "customer_postal_code": "postal",
}


def read_raw_feed(
    feeds: Feeds, feed_name: str, load_time: datetime | None = None
) -> DataFrame:
    """Read a feed in its raw-layer schema.

    `loaded_timestamp` is `load_time` if given, else the delivery time (the current time for non-incremental feeds).
    """
    df = read_flattened_feed(feeds, feed_name)
    if feed_name == "direct_sales":
        df = df.withColumn("qty", valid_qty_or_null("qty"))
    if load_time:
        return df.withColumn("loaded_timestamp", lit(load_time))
    return df.withColumn(
        "loaded_timestamp",
        col("delivered_at") if is_incremental_feed(feed_name) else current_timestamp(),
    )


def read_flattened_feed(feeds: Feeds, feed_name: str) -> DataFrame:
    """Read a feed, converting the nested reseller format to the flat schema. Other feeds are returned unchanged."""
    if feed_name != "reseller_type2_sales":
        return feeds[feed_name]
    return feeds[feed_name].selectExpr(
        "transaction_id",
        "reseller_id",
        "product_name",
        "qty AS quantity",
        "total_amount",
        "sales_channel",
        *[
            f"customer.{field} AS {column}"
            for column, field in _CUSTOMER_FIELDS.items()
        ],
        "series_city",
        "created_date",
        "delivered_at",
    )


def read_reseller_feeds(feeds: Feeds) -> DataFrame:
    """Return the union of both reseller feeds in the flat schema."""
    return read_flattened_feed(feeds, "reseller_type1_sales").unionByName(
        read_flattened_feed(feeds, "reseller_type2_sales")
    )
