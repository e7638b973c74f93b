"""Incremental maintenance of individual tables: appends, upserts and period backfills."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit

from salesmart.concurrency import run_concurrently
from salesmart.functions.days import month_key, parse_utc_timestamp
from salesmart.functions.values import sum_counts, sum_money
from salesmart.operators.joins import lookup_join
from salesmart.operators.pruning import build_batch_range_filter
from salesmart.operators.versions import latest_per_key
from salesmart.plans.sales import (
    SALE_ID_COLUMNS,
    SALE_KEY,
    SALES_FEEDS,
    SalesFeed,
    get_current_sales,
    sale_versions,
    get_stored_sales,
)
from salesmart.sources.feeds import Feeds
from salesmart.storage.scratch import (
    materialize,
    create_local_dataframe,
    new_scratch_path,
)
from salesmart.storage.table import Table, open_output_table
from salesmart.warehouse.mart import append_deliveries
from salesmart.warehouse.partitions import BY_MONTH_OF_DATE

STORED_SALE_COLUMNS = (
    *SALE_ID_COLUMNS,
    "buyer",
    "product",
    "channel",
    "bought_date",
    "qty",
    "amount",
    "delivered_at",
)

_RUN_LOG_SCHEMA = """feed string, run_number int, mark_before timestamp, rows_loaded bigint, mark_after timestamp,
    rows_stored bigint"""


def archive_deliveries(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2023-01-01", "2024-01-01", "2024-01-01"),
) -> DataFrame:
    """Append each sales feed's new deliveries to its archive, with one run per cutoff and a final unbounded run.

    Returns a log with one row per feed and run: the high-water mark before and after, and the loaded and
    stored row counts. A run with no new data, such as one with a repeated cutoff, loads nothing.
    """
    feeds = Feeds(spark, feed_dir)

    def archive_feed(feed: SalesFeed) -> list[tuple]:
        table = open_output_table(spark, output_dir, f"{feed.source}_archive")
        table.create(feeds[feed.source].schema)
        run_log, row_count = [], table.read().count()
        for run_number, cutoff in enumerate([*cutoffs, None], start=1):
            watermark_before, watermark_after = append_deliveries(
                table, feeds.until(cutoff), feed.source
            )
            previous_count = row_count
            row_count = table.read().count()
            run_log.append(
                (
                    feed.label,
                    run_number,
                    watermark_before,
                    row_count - previous_count,
                    watermark_after,
                    row_count,
                )
            )
        return run_log

    run_logs = run_concurrently(
        spark, [partial(archive_feed, feed) for feed in SALES_FEEDS]
    )
    return create_local_dataframe(
        spark, [entry for run_log in run_logs for entry in run_log], _RUN_LOG_SCHEMA
    )


def store_current_sales(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    before: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored latest version of each sale for downstream reports and models.

    Jobs read it when `spark.salesmart.storedSales` is set to `output_dir`. Loads only deliveries after the high-water
    mark and, if given, earlier than `before`. Returns each feed's old and new high-water marks and stored sale count.
    """
    feeds = Feeds(spark, feed_dir, before)
    storage_dir = output_dir or new_scratch_path(spark, "current-sales")

    def refresh_feed(feed: SalesFeed) -> tuple:
        stored = get_stored_sales(feeds, feed, storage_dir)
        watermark_before = stored.mark()
        feeds.verify(feed.source, after=watermark_before)
        stored.refresh()
        return (
            feed.label,
            watermark_before,
            stored.mark(),
            stored.table.read().count() if stored.table.exists() else 0,
        )

    run_log = run_concurrently(
        spark, [partial(refresh_feed, feed) for feed in SALES_FEEDS]
    )
    return create_local_dataframe(
        spark,
        run_log,
        "feed string, mark_before timestamp, mark_after timestamp, sale_count bigint",
    )


def upsert_customer_contacts(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    keys: Sequence[str] = ("email",),
    cutoff: str = "2024-01-01",
) -> DataFrame:
    """Upsert customer rows delivered at or after the cutoff into `customer_contacts` and return the updated contacts.

    The batch replaces existing contacts that match on `keys`. A new table is initialized with the pre-cutoff rows.
    """
    customers = Feeds(spark, feed_dir, strict=True)["direct_customers"]
    in_batch = col("delivered_at") >= parse_utc_timestamp(cutoff)
    table = open_output_table(spark, output_dir, "customer_contacts")
    if not table.exists():
        table.replace(customers.filter(~in_batch))
    table.upsert(customers.filter(in_batch), keys)
    return table.read().select(
        "customer_id", "email", "last_name", "city", "delivered_at"
    )


def upsert_monthly_sales(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2024-07-01",
) -> DataFrame:
    """Upsert sales delivered at or after the cutoff into the `sales` table and return monthly totals.

    A new table is initialized with the sales as of the cutoff. Each month also reports how many existing
    sales moved into or out of it because of a date correction.
    """
    feeds = Feeds(spark, feed_dir, strict=True)
    in_batch = col("delivered_at") >= parse_utc_timestamp(cutoff)
    table = get_or_create_sales_table(feeds.until(cutoff), output_dir)
    batch = sale_versions(feeds).filter(in_batch)
    range_filter = build_batch_range_filter(batch, "transaction_id", "agent_id")
    sales_before = table.read().filter(range_filter)
    table.upsert(
        latest_per_key(batch, SALE_KEY).select(*STORED_SALE_COLUMNS),
        SALE_KEY,
        search_where=range_filter,
    )
    sales_after = table.read()

    month = month_key("bought_date")
    month_changes = (
        sales_after.filter(in_batch)
        .select(*SALE_ID_COLUMNS, month.alias("new_month"))
        .join(
            sales_before.select(*SALE_ID_COLUMNS, month.alias("old_month")),
            list(SALE_KEY),
        )
        .filter(~col("new_month").eqNullSafe(col("old_month")))
        .selectExpr(
            "stack(2, new_month, 1, 0, old_month, 0, 1) AS (bought_month, moved_in, moved_out)"
        )
    )
    return _compute_monthly_totals(sales_after, month_changes)


def backfill_sales_period(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2024, 4, 1),
    last_day: date = date(2024, 6, 30),
    cutoff: str = "2024-07-01",
) -> DataFrame:
    """Backfill one period of the `sales` table from all deliveries and return monthly totals.

    A new table is initialized with the sales as of the cutoff.
    """
    feeds = Feeds(spark, feed_dir, strict=True)
    table = get_or_create_sales_table(feeds.until(cutoff), output_dir)
    restated = restate_period(table, feeds, first_day, last_day)
    restated_counters = restated.select(
        month_key("bought_date").alias("bought_month"), lit(1).alias("restated_sales")
    )
    return _compute_monthly_totals(table.read(), restated_counters)


def get_or_create_sales_table(feeds: Feeds, output_dir: str | None) -> Table:
    """Return the month-partitioned `sales` table, creating it from the feeds' current sales if it doesn't exist."""
    table = open_output_table(feeds.spark, output_dir, "sales", BY_MONTH_OF_DATE)
    if not table.exists():
        table.replace(get_current_sales(feeds).select(*STORED_SALE_COLUMNS))
    return table


def restate_period(
    table: Table, feeds: Feeds, first_day: date, last_day: date
) -> DataFrame:
    """Upsert the latest version of every sale whose stored or current date falls in the period.

    Other sales are left unchanged, even if stale. The update is atomic for readers.
    Returns the restated sales. Deduplication ranks only the versions of sales that were ever dated in the period.
    """
    in_period = col("bought_date").between(first_day, last_day)
    partition_filter = col("bought_month").between(
        month_key(lit(first_day)), month_key(lit(last_day))
    )
    stored_keys = (
        table.read_with_partition()
        .filter(partition_filter & in_period)
        .selectExpr(*SALE_ID_COLUMNS, "true AS was_in_period")
    )
    source_keys = (
        sale_versions(feeds)
        .filter(in_period)
        .selectExpr(*SALE_ID_COLUMNS, "false AS was_in_period")
    )
    combined_keys = (
        stored_keys.unionByName(source_keys)
        .groupBy(*SALE_KEY)
        .agg(bool_or("was_in_period").alias("was_in_period"))
    )
    candidates = materialize(combined_keys, "candidates")
    range_filter = build_batch_range_filter(candidates, "transaction_id", "agent_id")
    sales = latest_per_key(
        lookup_join(
            sale_versions(feeds).filter(range_filter), candidates, SALE_KEY, "inner"
        ),
        SALE_KEY,
    )
    restated = materialize(
        sales.filter(in_period | col("was_in_period")).select(*STORED_SALE_COLUMNS),
        "restated",
    )
    table.upsert(restated, SALE_KEY, search_where=range_filter)
    return restated


def _compute_monthly_totals(sales: DataFrame, counters: DataFrame) -> DataFrame:
    """Aggregate sale count, revenue and the sum of each metric column in `counters` by month."""
    sales_with_month = sales.select(
        month_key("bought_date").alias("bought_month"), lit(1).alias("sale"), "amount"
    )
    return (
        sales_with_month.unionByName(counters, allowMissingColumns=True)
        .groupBy("bought_month")
        .agg(
            count("sale").alias("sale_count"),
            sum_money("amount").alias("revenue"),
            *[
                sum_counts(name).alias(name)
                for name in counters.columns
                if name != "bought_month"
            ],
        )
    )
