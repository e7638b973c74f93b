"""Erase the PII (names and contact details) of long-inactive customers, preserving their keys and sales.

Erasure rewrites every table that contains PII. Like all writes, it never deletes files, so the PII remains on disk
until a storage administrator deletes the folders returned by `list_folders_to_purge`.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from salesmart.concurrency import run_concurrently
from salesmart.functions.days import parse_utc_timestamp
from salesmart.operators.joins import anti_join
from salesmart.operators.sieve import sparse_lookup_join
from salesmart.plans.core_tables import DIM_CUSTOMER
from salesmart.plans.erasure import (
    ACTIVITY_TABLES,
    PII_COLUMNS_BY_TABLE,
    find_inactive_customers,
)
from salesmart.sources.feeds import Feeds
from salesmart.storage.scratch import materialize
from salesmart.storage.table import Table
from salesmart.warehouse.mart import DIMENSIONS, Warehouse

log = logging.getLogger(__name__)


def erase_inactive_customers(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    inactive_since: str = "2023-01-01",
) -> DataFrame:
    """Bring the warehouse up to date, then erase the PII of customers with no delivery since `inactive_since`.

    Returns the customer dimension with `erased` and `raw_rows_erased`. Superseded files are not deleted.
    """
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse(feeds.spark, output_dir)
    warehouse.load(feeds)
    return erase_pii(warehouse, parse_utc_timestamp(inactive_since))


def erase_pii(warehouse: Warehouse, inactive_since: datetime) -> DataFrame:
    """Null out PII in raw, staging and core for customers with no row delivered at or after `inactive_since`.

    All rows and keys are preserved. Erasures are recorded first and applied by every load mode, so reloading
    the same feeds doesn't restore the PII, and completes any interrupted erasure.

    Returns the updated customer dimension. `erased` flags the customers covered by this cutoff, and
    `raw_rows_erased` counts their rows in the raw tables that contain PII.
    """
    raw_dfs = {name: warehouse.table("raw", name).read() for name in ACTIVITY_TABLES}
    inactive_df = materialize(
        find_inactive_customers(raw_dfs, inactive_since), "inactive"
    )
    _record_erasures(
        warehouse.erasures(), inactive_df.select("customer_key", "erased_through")
    )
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.apply_erasures, name) for name in PII_COLUMNS_BY_TABLE],
    )
    warehouse.load_dimension(DIM_CUSTOMER)
    if warehouse.database:
        warehouse.publish_names(warehouse.database)
    log.warning(
        "%d superseded folders hold details until they are deleted",
        len(list_folders_to_purge(warehouse)),
    )

    customers_df = sparse_lookup_join(
        warehouse.core(DIM_CUSTOMER).read(), inactive_df, [DIM_CUSTOMER.key]
    )
    erased_row_count = col("raw_rows_erased")
    return customers_df.select(
        *DIM_CUSTOMER.columns,
        erased_row_count.isNotNull().alias("erased"),
        coalesce(erased_row_count, lit(0)).alias("raw_rows_erased"),
    )


def list_folders_to_purge(warehouse: Warehouse) -> list[str]:
    """List the folders that may still contain erased PII: old versions and interrupted writes of the PII tables."""
    tables = [
        *[warehouse.table("raw", name) for name in PII_COLUMNS_BY_TABLE],
        warehouse.table("staging", DIMENSIONS[DIM_CUSTOMER].staging_table),
        warehouse.core(DIM_CUSTOMER),
    ]
    return [
        folder for table in tables for folder in table.unused_folders(keep_versions=1)
    ]


def _record_erasures(table: Table, erasures_df: DataFrame) -> None:
    """Upsert new erasures. If there are none, the table version is unchanged, so no raw table is rewritten."""
    new_erasures_df = (
        anti_join(erasures_df, table.read(), erasures_df.columns)
        if table.exists()
        else erasures_df
    )
    if not new_erasures_df.isEmpty():
        table.upsert(new_erasures_df, ["customer_key"])
