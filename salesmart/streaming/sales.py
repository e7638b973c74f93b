"""Streaming jobs that incrementally maintain tables from the sales feeds.

Corrections can arrive months late, so no watermark could safely evict a sale's state. Per-sale state is
therefore persisted in a table rather than on the executors. Each batch handler compares the batch with
the stored sales in its id range, which also makes it idempotent when a batch is replayed after a crash.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, struct, when
from pyspark.sql.types import StructType

from salesmart.functions.days import date_key
from salesmart.operators.pruning import build_batch_range_filter
from salesmart.operators.versions import (
    detect_changed_versions,
    first_per_key,
    latest_per_key,
)
from salesmart.plans.dimensions import product_key
from salesmart.plans.matching import with_first_matches
from salesmart.plans.sales import (
    SALE_ID_COLUMNS,
    SALE_KEY,
    SALES_FEEDS,
    delivered_sales,
    merged_totals,
    sale_totals,
    sale_versions,
)
from salesmart.sources.feeds import Feeds
from salesmart.storage.files import list_names
from salesmart.storage.scratch import (
    materialize,
    create_local_dataframe,
    new_scratch_path,
)
from salesmart.storage.table import Table, open_output_table, open_partitioned_table
from salesmart.streaming.arrived_files import check_pending_files
from salesmart.streaming.runner import AVAILABLE_NOW, Trigger, checkpoint_path
from salesmart.warehouse.partitions import BY_MONTH_OF_DATE_KEY

_LIVE_FACT_SCHEMA = """feed string, agent_id bigint, transaction_id bigint, product_key string, geography_key bigint,
    channel_key bigint, bought_date_key int, qty int, amount decimal(18,3), commissionpaid double,
    loaded_timestamp timestamp"""
_LEDGER_VALUE_COLUMNS = ("bought_date", "qty", "amount", "delivered_at")
_DIRECT_VALUE_COLUMNS = (
    "customer_id",
    "product_id",
    "amount",
    "qty",
    "channel_id",
    "bought_date",
)


def ingest_raw_sales(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Append every incoming row from the three sales feeds to `raw_sales`, exactly once and as delivered.

    Spark's file sink logs the files of each committed batch, so readers never see output from a failed one.
    The sink has no per-batch hook, so columns are validated only at startup, on the files pending at that time.
    """
    path = (
        f"{output_dir}/raw_sales"
        if output_dir
        else new_scratch_path(spark, "raw_sales")
    )
    sales_df = delivered_sales(trigger.streams(spark, feed_dir)).withColumnRenamed(
        "delivered_at", "loaded_timestamp"
    )
    check_pending_files(
        spark, checkpoint_path(path), feed_dir, [feed.source for feed in SALES_FEEDS]
    )
    trigger.run(
        sales_df.writeStream.format("parquet").option("path", f"{path}/data"), path
    )
    if not list_names(spark, f"{path}/data"):
        return create_local_dataframe(spark, [], sales_df.schema)
    return spark.read.schema(sales_df.schema).parquet(f"{path}/data")


def maintain_live_fact(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    dimension_dir: str | None = None,
) -> DataFrame:
    """Maintain `live_fact`: the latest version of each sale, enriched with dimension keys and commission.

    Products, channels, cities and resellers are read from `dimension_dir`, which defaults to `feed_dir`.
    """
    table = open_output_table(spark, output_dir, "live_fact", BY_MONTH_OF_DATE_KEY)
    versions_df = sale_versions(trigger.streams(spark, feed_dir)).select(
        *SALE_ID_COLUMNS, "product", "channel", *_LEDGER_VALUE_COLUMNS
    )
    table.create(StructType.fromDDL(_LIVE_FACT_SCHEMA))
    trigger.run_batches(
        versions_df,
        partial(upsert_live_fact, table, dimension_dir or feed_dir),
        table.path,
    )
    return table.read()


def maintain_daily_revenue(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    ids_per_block: int = 1_000_000,
) -> DataFrame:
    """Maintain `daily_revenue` per agent and day. A correction retracts the sale's previous version from its day.

    A ledger stores the version of each sale included in the totals. It is range-partitioned by transaction id,
    with `ids_per_block` fixed on the first run. Each batch reads and rewrites only the partitions it affects.
    """
    totals = open_output_table(spark, output_dir, "daily_revenue")
    versions_df = sale_versions(trigger.streams(spark, feed_dir)).select(
        *SALE_ID_COLUMNS, *_LEDGER_VALUE_COLUMNS
    )
    version_struct = struct(*_LEDGER_VALUE_COLUMNS)
    entries_df = versions_df.select(
        *SALE_ID_COLUMNS,
        version_struct.alias("counted"),
        version_struct.alias("replaced"),
        lit(True).alias("is_new"),
    )
    ledger = open_partitioned_table(
        spark,
        f"{totals.path}/ledger",
        entries_df.schema,
        "transaction_id div {size}",
        ids_per_block,
    )
    totals.create(
        versions_df.groupBy("agent_id", "bought_date").agg(*sale_totals()).schema
    )
    trigger.run_batches(
        versions_df, partial(update_daily_totals, totals, ledger), totals.path
    )
    return totals.read()


def capture_sale_changes(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Append a direct sale to `sale_versions` when it is new or differs from its latest stored version.

    Duplicates and unchanged resends are dropped no matter how late they are. Deliveries must arrive in order.
    """
    table = open_output_table(spark, output_dir, "sale_versions")
    sales_df = trigger.streams(spark, feed_dir)["direct_sales"]
    table.create(
        sales_df.select(
            "transaction_id",
            lit(1).alias("version"),
            *_DIRECT_VALUE_COLUMNS,
            "delivered_at",
        ).schema
    )
    trigger.run_batches(sales_df, partial(append_changed_sales, table), table.path)
    return table.read()


def upsert_live_fact(table: Table, dimension_dir: str, batch: DataFrame) -> None:
    """Enrich the batch and upsert it into the table, keeping the most recently delivered version of each sale."""
    dimension_feeds = Feeds(table.spark, dimension_dir, strict=True)
    enriched_df = with_first_matches(
        latest_per_key(batch, SALE_KEY), dimension_feeds
    ).select(
        *SALE_ID_COLUMNS,
        product_key().alias("product_key"),
        "geography_key",
        "channel_key",
        date_key("bought_date").alias("bought_date_key"),
        "qty",
        "amount",
        (col("commission_pct") * col("amount").cast("double")).alias("commissionpaid"),
        col("delivered_at").alias("loaded_timestamp"),
    )
    keep_latest = partial(
        first_per_key, keys=SALE_KEY, order=[desc("loaded_timestamp")]
    )
    range_filter = build_batch_range_filter(batch, "transaction_id", "agent_id")
    table.merge(
        enriched_df, SALE_KEY, keep_latest, search_where=range_filter, combined=True
    )


def update_daily_totals(totals: Table, ledger: Table, batch: DataFrame) -> None:
    """Write the batch's newer sale versions and those they replace to the ledger, then update the totals.

    The totals table records the last ledger version applied to it. After a crash between the two steps,
    pending entries are applied first, so the replayed batch has no newer versions to add.
    """
    _apply_ledger_entries(totals, ledger)
    incoming_df = materialize(
        latest_per_key(batch, SALE_KEY).select(
            *SALE_ID_COLUMNS, struct(*_LEDGER_VALUE_COLUMNS).alias("arrived")
        ),
        "batch",
    )
    if partitions := ledger.partitioning.values_in(incoming_df):
        joined_df = (
            ledger.read(partitions=partitions)
            .select(*SALE_ID_COLUMNS, "counted")
            .join(incoming_df, list(SALE_KEY), "full")
        )
        is_new = expr(
            "counted IS NULL OR coalesce(arrived.delivered_at > counted.delivered_at, false)"
        )
        entries_df = joined_df.select(
            *SALE_ID_COLUMNS,
            when(is_new, col("arrived")).otherwise(col("counted")).alias("counted"),
            when(is_new, col("counted")).alias("replaced"),
            is_new.alias("is_new"),
        )
        ledger.replace_partitions(
            partitions, entries_df, notes={"entered_blocks": partitions}
        )
        _apply_ledger_entries(totals, ledger)


def _apply_ledger_entries(totals: Table, ledger: Table) -> None:
    ledger_version = ledger.version()
    if (
        "entered_blocks" not in ledger_version.notes
        or totals.version().notes.get("ledger_version") == ledger_version.number
    ):
        return
    entries_df = ledger.read(partitions=ledger_version.notes["entered_blocks"]).filter(
        "is_new"
    )
    deltas_df = entries_df.selectExpr(
        "agent_id",
        """stack(2,
            counted.bought_date, 1, CAST(counted.qty AS bigint), counted.amount,
            replaced.bought_date, IF(replaced IS NULL, 0, -1), -CAST(replaced.qty AS bigint), -replaced.amount
        ) AS (bought_date, sale_count, units, revenue)""",
    )
    daily_totals_df = (
        totals.read()
        .unionByName(deltas_df)
        .groupBy("agent_id", "bought_date")
        .agg(*merged_totals())
    )
    totals.replace(
        daily_totals_df.filter("sale_count > 0"),
        notes={"ledger_version": ledger_version.number},
    )


def append_changed_sales(table: Table, batch: DataFrame) -> None:
    """Append the batch's new or changed sales as new versions."""
    existing_df = table.read().filter(build_batch_range_filter(batch, "transaction_id"))
    versions_df = detect_changed_versions(
        batch, ["transaction_id"], _DIRECT_VALUE_COLUMNS, existing_df
    )
    table.append(versions_df.filter("is_new").select(*existing_df.columns))
