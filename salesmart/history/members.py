"""Slowly changing dimension (SCD Type 2) history for products and customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.versions import detect_changed_versions, with_validity
from salesmart.plans.dimensions import (
    CUSTOMER_PII_COLUMNS,
    PRODUCT_ATTRIBUTES,
    get_current_products,
)
from salesmart.sources.feeds import Feeds
from salesmart.storage.table import Partitioning, Table, open_output_table, publish

# Closed versions are immutable, so a merge never rewrites them.
IS_OPEN_PARTITIONING = Partitioning("is_open", "CAST(is_current AS int)")


def product_history(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `product_history` with a new version for each change to a product's name, city or price."""
    deliveries = get_current_products(
        Feeds(spark, feed_dir, strict=True)["products"], per_delivery=True
    )
    return publish(
        _build_history(deliveries, "product_id", PRODUCT_ATTRIBUTES),
        output_dir,
        "product_history",
    )


def customer_history(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2024-01-01",),
) -> DataFrame:
    """Incrementally merge all direct customer deliveries into `customer_history`, in batches split at `cutoffs`."""
    table = open_output_table(
        spark, output_dir, "customer_history", IS_OPEN_PARTITIONING
    )
    all_feeds = Feeds(spark, feed_dir, strict=True)
    watermark = None
    for cutoff in [*cutoffs, None]:
        feeds = all_feeds.until(cutoff)
        deliveries = feeds["direct_customers"]
        if watermark:
            deliveries = deliveries.filter(deliveries["delivered_at"] >= watermark)
        merge_history(
            table, deliveries, "customer_id", list(CUSTOMER_PII_COLUMNS.values())
        )
        watermark = feeds.before
    return table.read()


def merge_history(
    table: Table, deliveries: DataFrame, key: str, tracked_columns: Sequence[str]
) -> None:
    """Apply an SCD Type 2 merge to a history table that uses `IS_OPEN_PARTITIONING`.

    Deliveries must be merged in chronological order. The merge is idempotent.
    """
    open_versions = None
    if table.exists():
        open_versions = table.read(partitions=[1]).withColumnRenamed(
            "valid_from", "delivered_at"
        )
    table.upsert(
        _build_history(deliveries, key, tracked_columns, open_versions),
        [key, "version"],
    )


def _build_history(
    deliveries: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    open_versions: DataFrame | None = None,
) -> DataFrame:
    versions = with_validity(
        detect_changed_versions(deliveries, [key], tracked_columns, open_versions),
        [key],
    )
    return versions.select(
        key, "version", *tracked_columns, "valid_from", "valid_to", "is_current"
    )
