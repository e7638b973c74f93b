"""Streaming jobs that maintain reseller customers and track late-arriving customers for direct sales."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from salesmart.functions.days import add_hours, parse_utc_timestamp
from salesmart.operators.joins import semi_join, lookup_join, anti_join
from salesmart.operators.versions import get_high_water_mark
from salesmart.plans.dimensions import reseller_customers
from salesmart.plans.raw import read_reseller_feeds
from salesmart.sources.feeds import Feeds
from salesmart.storage.scratch import materialize
from salesmart.storage.table import Table, open_output_table, open_partitioned_table
from salesmart.streaming.runner import AVAILABLE_NOW, Trigger

# The bucket count is fixed at table creation. Aim for a few million customers per bucket.
DEFAULT_BUCKETS = 16

_HELD_SALES_SCHEMA = "transaction_id bigint, delivered_at timestamp, customer_id bigint, status string, known_at timestamp"
_KNOWN_CUSTOMERS_SCHEMA = "customer_id bigint, known_at timestamp"
_BUCKET_EXPR = "pmod(xxhash64(customer_id), {size})"
_WAITING_PARTITION = -1


def maintain_reseller_customers(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    dimension_dir: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Incrementally update `reseller_customers` to match a full rebuild, including first- and last-seen times.

    Resellers are read from `dimension_dir`, which defaults to `feed_dir`. Customers are hash-partitioned by
    key into `buckets` buckets, and each micro-batch rewrites only the buckets containing its customers.
    """
    path = open_output_table(spark, output_dir, "reseller_customers").path
    dimension_dir = dimension_dir or feed_dir
    sales_df = read_reseller_feeds(trigger.streams(spark, feed_dir))
    schema = reseller_customers(
        sales_df, Feeds(spark, dimension_dir)["resellers"]
    ).schema
    table = open_partitioned_table(
        spark, path, schema, "pmod(xxhash64(customer_key), {size})", buckets
    )
    trigger.run_batches(sales_df, partial(merge_customers, table, dimension_dir), path)
    return table.read()


def track_late_arriving_customers(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    patience_hours: int = 168,
    streams_ended: bool = False,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Maintain `held_sales`, the direct sales that were delivered before their customer record.

    A sale's status is 'arrived' if the customer is delivered within `patience_hours`. Otherwise it is 'waiting'
    until the customer stream's high-water mark passes that deadline or `streams_ended` is set, then 'timed_out'.
    Only delivery timestamps are compared, so the result doesn't depend on which stream is read faster.

    Customers and resolved sales are bucketed by customer ID. Waiting sales are stored in a separate partition.
    """
    path = open_output_table(spark, output_dir, "held_sales").path
    partition_expr = f"IF(status = 'waiting', {_WAITING_PARTITION}, {_BUCKET_EXPR})"
    held = open_partitioned_table(
        spark, path, StructType.fromDDL(_HELD_SALES_SCHEMA), partition_expr, buckets
    )
    known = open_partitioned_table(
        spark,
        f"{path}/known_customers",
        StructType.fromDDL(_KNOWN_CUSTOMERS_SCHEMA),
        _BUCKET_EXPR,
        buckets,
    )
    streams = trigger.streams(spark, feed_dir)
    sales_df = (
        streams["direct_sales"]
        .select("transaction_id", "delivered_at", "customer_id")
        .dropna()
    )
    customers_df = streams["direct_customers"].select("delivered_at", "customer_id")
    events_df = sales_df.unionByName(customers_df, allowMissingColumns=True)
    trigger.run_batches(
        events_df, partial(update_held_sales, held, known, patience_hours), path
    )
    if streams_ended:
        held.replace_partitions(
            [_WAITING_PARTITION],
            held.read(partitions=[_WAITING_PARTITION]).withColumn(
                "status", lit("timed_out")
            ),
        )
    return held.read()


def merge_customers(table: Table, dimension_dir: str, batch: DataFrame) -> None:
    """Upsert the customers from a micro-batch of flattened reseller sales.

    Every column is aggregated with min or max, so the merge is idempotent and order-independent.
    """
    updates_df = materialize(
        reseller_customers(
            batch, Feeds(table.spark, dimension_dir, strict=True)["resellers"]
        ),
        "batch",
    )
    if buckets := table.partitioning.values_in(updates_df):
        existing_df = table.read(partitions=buckets)
        join_keys = ["customer_key"]
        min_exprs = [
            F.min(name).alias(name)
            for name in updates_df.columns
            if name not in ("customer_key", "last_seen")
        ]
        combined_df = semi_join(existing_df, updates_df, join_keys).unionByName(
            updates_df
        )
        merged_df = combined_df.groupBy(*join_keys).agg(
            *min_exprs, F.max("last_seen").alias("last_seen")
        )
        table.replace_partitions(
            buckets,
            anti_join(existing_df, updates_df, join_keys).unionByName(merged_df),
        )


def update_held_sales(
    held: Table, known: Table, patience_hours: int, batch: DataFrame
) -> None:
    """Record customer arrivals (rows with a null `transaction_id`), then set the status of new and affected held sales.

    A customer's `known_at` can only move earlier, so a sale whose customer was already known never needs to be
    stored. A held sale is re-evaluated only while it is waiting or when the batch affects its bucket.
    """
    events_df = materialize(batch.distinct(), "batch")
    is_sale = col("transaction_id").isNotNull()
    high_water_mark = _record_customer_arrivals(known, events_df.filter(~is_sale))
    customers_df = known.read(partitions=known.partitioning.values_in(events_df))

    def filter_early_sales(sales_df: DataFrame) -> DataFrame:
        return lookup_join(sales_df, customers_df, ["customer_id"]).filter(
            "known_at IS NULL OR known_at > delivered_at"
        )

    newly_held_df = materialize(
        filter_early_sales(events_df.filter(is_sale)).select(*events_df.columns), "held"
    )
    affected_partitions = [
        _WAITING_PARTITION,
        *known.partitioning.values_in(
            newly_held_df.unionByName(events_df.filter(~is_sale))
        ),
    ]
    deadline = add_hours("delivered_at", patience_hours)
    is_within_deadline = col("known_at") <= deadline
    status_df = filter_early_sales(
        held.read(partitions=affected_partitions)
        .select(*events_df.columns)
        .unionByName(newly_held_df)
        .distinct()
    ).select(
        *events_df.columns,
        when(is_within_deadline, "arrived")
        .when(lit(high_water_mark) > deadline, "timed_out")
        .otherwise("waiting")
        .alias("status"),
        when(is_within_deadline, col("known_at")).alias("known_at"),
    )
    held.replace_partitions(affected_partitions, status_df)


def _record_customer_arrivals(known: Table, arrivals_df: DataFrame) -> datetime | None:
    """Store each customer's earliest delivery time and return the customer stream's high-water mark."""
    saved_high_water_mark = known.version().notes.get("clock")
    high_water_mark = saved_high_water_mark and parse_utc_timestamp(
        saved_high_water_mark
    )
    if buckets := known.partitioning.values_in(arrivals_df):
        high_water_mark = max(
            filter(
                None,
                [high_water_mark, get_high_water_mark(arrivals_df, "delivered_at")],
            )
        )
        combined_df = known.read(partitions=buckets).union(
            arrivals_df.select("customer_id", "delivered_at")
        )
        first_seen_df = combined_df.groupBy("customer_id").agg(
            F.min("known_at").alias("known_at")
        )
        known.replace_partitions(
            buckets, first_seen_df, notes={"clock": high_water_mark.isoformat()}
        )
    return high_water_mark
