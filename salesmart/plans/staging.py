"""Staged sales: the rows of each sale's latest delivery, with their dimension keys and commission.

Staging does not filter out bad data. Duplicates are kept, ambiguous names fan out to one row per match, and
failed lookups and invalid values become null; the data tests and the quarantine report them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from salesmart.functions.days import date_key
from salesmart.functions.keys import ERASED_KEY, customer_key
from salesmart.functions.values import MONEY_TYPE, valid_number_or_null
from salesmart.operators.copies import expand_duplicates
from salesmart.operators.joins import union_all
from salesmart.operators.versions import latest_deliveries
from salesmart.plans.dimensions import product_key
from salesmart.plans.matching import (
    Lookups,
    match_agents,
    with_all_matches,
    with_all_matches_clustered,
)
from salesmart.plans.sales import (
    DIRECT,
    SALE_KEY,
    TYPE2,
    SalesFeed,
    conform,
    is_direct,
    with_parsed_values,
)
from salesmart.warehouse.partitions import BY_MONTH_OF_DATE

COMBINED_COLUMNS = (
    "customer_key",
    "transaction_id",
    "product_key",
    "channel_key",
    "reseller_id",
    "bought_date_key",
    "total_amount",
    "qty",
    "product_price",
    "geography_key",
    "commissionpaid",
    "commissionpct",
    "loaded_timestamp",
)
_AMOUNTS = ("total_amount", "product_price")
_COMMISSION = ("commissionpaid", "commissionpct")


def match_sales(versions: DataFrame, lookups: Lookups) -> DataFrame:
    """Select each sale's latest delivery from `sale_versions` and join all matching products and channels.

    Very large groups of duplicates stay collapsed until `with_staging_columns`.
    """
    return with_all_matches(
        latest_deliveries(versions, SALE_KEY, bundled=True), lookups
    )


def match_raw_sales(
    feed: SalesFeed, raw_sales: DataFrame, lookups: Lookups
) -> DataFrame:
    """Like `match_sales` for one feed's raw rows, clustered by month. Adds `commission_pct` (null for direct sales)."""
    passthrough_columns = [
        column
        for column in ("loaded_timestamp", ERASED_KEY)
        if column in raw_sales.columns
    ]
    versions = with_parsed_values(conform(feed, raw_sales, *passthrough_columns))
    if feed == DIRECT:
        # With no reseller rows present, the customer id can be shuffled as a long. Its hash is unchanged.
        versions = versions.withColumn("buyer", col("buyer").cast("long"))
    latest = latest_deliveries(versions, SALE_KEY, bundled=True)
    month = expr(BY_MONTH_OF_DATE.expression)
    if feed == DIRECT:
        matched_sales = with_all_matches_clustered(feed, latest, lookups, month)
        return matched_sales.withColumn("commission_pct", lit(None).cast("double"))
    return with_all_matches_clustered(
        feed, match_agents(latest, lookups.agents), lookups, month
    )


def with_staging_columns(matched_sales: DataFrame) -> DataFrame:
    """Add the warehouse keys and measures to matched sales.

    Call this after the last shuffle: it expands collapsed duplicates, and hash keys don't compress.
    """
    total_amount = _round_for_resellers(valid_number_or_null("delivered_amount"))
    return expand_duplicates(matched_sales).withColumns(
        {
            "customer_key": customer_key(matched_sales, "agent_id", "buyer"),
            "product_key": product_key(),
            "reseller_id": col("agent_id"),
            "bought_date_key": date_key("bought_date"),
            "total_amount": total_amount,
            "product_price": _round_for_resellers(col("price")),
            "commissionpaid": col("commission_pct") * total_amount,
            "commissionpct": col("commission_pct"),
        }
    )


def to_staging_rows(feed: SalesFeed, matched_sales: DataFrame) -> DataFrame:
    """Convert one feed's matched sales to the schema of its staging table."""
    staged = with_staging_columns(matched_sales.withColumn("feed", lit(feed.label)))
    if feed == DIRECT:
        return staged.selectExpr(*_cast_measure_exprs(_COMMISSION, MONEY_TYPE))
    columns = _cast_measure_exprs(_AMOUNTS, MONEY_TYPE)
    if feed == TYPE2:
        columns.insert(COMBINED_COLUMNS.index("product_key"), "product AS product_name")
        columns.append("date_text AS created_date")
    return staged.selectExpr(*columns).withColumnRenamed("qty", "quantity")


def union_staging_tables(staging_tables: Mapping[SalesFeed, DataFrame]) -> DataFrame:
    """Union the staging tables, casting measures to double and adding a `feed` column."""
    columns = _cast_measure_exprs(_AMOUNTS + _COMMISSION, "double")
    return union_all(
        df.withColumnRenamed("quantity", "qty").selectExpr(
            *columns, f"'{feed.label}' AS feed"
        )
        for feed, df in staging_tables.items()
    )


def _round_for_resellers(amount: Column) -> Column:
    """Round reseller amounts to the currency precision they settle in. Direct amounts are left unchanged."""
    return when(is_direct(), amount).otherwise(amount.cast(MONEY_TYPE).cast("double"))


def _cast_measure_exprs(measures: tuple[str, ...], data_type: str) -> list[str]:
    return [
        f"CAST({name} AS {data_type}) AS {name}" if name in measures else name
        for name in COMBINED_COLUMNS
    ]
