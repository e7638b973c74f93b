"""Validate sales, loading valid rows into the fact table and quarantining invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count

from salesmart.functions.days import in_calendar
from salesmart.functions.values import concat_matching_names
from salesmart.plans.core_tables import FACT_SALES
from salesmart.plans.fact import with_fact_columns
from salesmart.plans.matching import with_first_matches
from salesmart.plans.sales import (
    DIRECT,
    RESELLER_FEEDS,
    SALE_ID_COLUMNS,
    get_current_sales,
    is_direct,
    with_parsed_values,
)
from salesmart.quality.suite import FACT_TESTS, require_passed, run_tests
from salesmart.sources.feeds import Feeds
from salesmart.storage.scratch import materialize
from salesmart.storage.table import open_output_table, publish
from salesmart.warehouse.partitions import BY_MONTH_OF_DATE, BY_MONTH_OF_DATE_KEY

_RAW_COLUMNS = (
    "buyer",
    "product",
    "channel",
    "delivered_qty",
    "delivered_amount",
    "date_text",
    "delivered_at",
)
_SOURCE_COLUMN_NAMES = {"delivered_qty": "qty", "delivered_amount": "amount"}
_LOOKUP_COLUMNS = (
    "product_id",
    "price",
    "geography_key",
    "channel_key",
    "sales_agent_key",
    "commission_pct",
)


def quarantine_sales(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw values of invalid sales to `sales_quarantine` and return each sale's failure reasons."""
    quarantined_sales = _write_quarantine(
        validate_sales(Feeds(spark, feed_dir, strict=True)), output_dir
    )
    return quarantined_sales.select(
        *SALE_ID_COLUMNS, "reasons", "date_text", "delivered_at"
    )


def publish_validated_fact(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a fact table with one row per valid sale, and quarantine invalid sales.

    Uses write-audit-publish: if a fact test fails on the written rows, readers still see the previous table.
    """
    checked_sales = materialize(
        validate_sales(Feeds(spark, feed_dir, strict=True)), "judged-sales"
    )
    _write_quarantine(checked_sales, output_dir)
    valid_sales = with_fact_columns(
        BY_MONTH_OF_DATE.cluster(checked_sales.filter("reasons = ''"))
    )
    table = open_output_table(
        spark, output_dir, "fact_sales_validated", BY_MONTH_OF_DATE_KEY
    )
    table.replace(
        FACT_SALES.select_from(valid_sales), audit=_require_valid_fact, clustered=True
    )
    return table.read()


def validate_sales(feeds: Feeds) -> DataFrame:
    """Return current sales with lookup columns and `reasons`, a string of failed rules (empty if valid)."""
    # A reseller that reuses a transaction ID across both feed formats produces a duplicate fact key.
    fact_key_window = Window.partitionBy("transaction_id", "agent_id")
    direct_sales, reseller_sales = (
        get_current_sales(feeds, sources, whole_rows=True)
        for sources in ([DIRECT], RESELLER_FEEDS)
    )
    reseller_sales = reseller_sales.withColumn(
        "in_both_feeds", count("*").over(fact_key_window) > 1
    )
    # Drop the parsed columns and re-parse after the lookup joins, so only the raw values are shuffled.
    raw_sales = direct_sales.unionByName(reseller_sales, allowMissingColumns=True).drop(
        "bought_date", "qty", "amount"
    )
    sales = with_parsed_values(
        with_first_matches(raw_sales, feeds).withColumnsRenamed(_SOURCE_COLUMN_NAMES)
    )
    has_unique_product = col("product_matches").eqNullSafe(1)
    failure_conditions = {
        "date": col("bought_date").isNull() | ~in_calendar("bought_date"),
        "qty": col("qty").isNull(),
        "amount": col("amount").isNull() | (col("amount") <= 0),
        "product": ~has_unique_product,
        "city": has_unique_product & col("geography_key").isNull(),
        "channel": ~col("channel_matches").eqNullSafe(1),
        "agent": ~is_direct() & col("commission_pct").isNull(),
        "key": col("in_both_feeds"),
    }
    return sales.select(
        *SALE_ID_COLUMNS,
        *_RAW_COLUMNS,
        *_LOOKUP_COLUMNS,
        "bought_date",
        "qty",
        concat_matching_names(failure_conditions).alias("reasons"),
    )


def _write_quarantine(checked_sales: DataFrame, output_dir: str | None) -> DataFrame:
    invalid_sales = checked_sales.filter("reasons != ''").select(
        *SALE_ID_COLUMNS, "reasons", *_RAW_COLUMNS
    )
    invalid_sales = invalid_sales.withColumnsRenamed(_SOURCE_COLUMN_NAMES)
    return publish(invalid_sales, output_dir, "sales_quarantine")


def _require_valid_fact(written: DataFrame) -> None:
    require_passed(run_tests({FACT_SALES.name: written}, FACT_TESTS))
