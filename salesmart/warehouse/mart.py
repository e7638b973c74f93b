"""The warehouse load: feeds to raw, raw to staging, staging to the core star schema.

Every table is committed atomically and tracks its own load progress, so a load can be interrupted
at any point and safely rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from copy import copy
from datetime import datetime, timezone
from functools import partial
from operator import getitem
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from salesmart.concurrency import run_concurrently
from salesmart.functions.days import parse_utc_timestamp
from salesmart.operators.pruning import build_batch_range_filter
from salesmart.operators.versions import (
    get_high_water_mark,
    is_after,
    collect_timestamp_aggregates,
)
from salesmart.plans import core_tables as core
from salesmart.plans import dimensions
from salesmart.plans.core_tables import TableSpec
from salesmart.plans.dates import build_date_dimension
from salesmart.plans.erasure import PII_COLUMNS_BY_TABLE, redact_pii
from salesmart.plans.fact import SALES_KEY_IDS, get_fact_changes, assign_fact_keys
from salesmart.plans.matching import Lookups
from salesmart.plans.raw import read_raw_feed
from salesmart.plans.sales import SALES_FEEDS, SalesFeed
from salesmart.plans.staging import (
    union_staging_tables,
    match_raw_sales,
    to_staging_rows,
)
from salesmart.sources.feeds import FEED_COLUMNS, Feeds, is_incremental_feed
from salesmart.storage.files import qualify_path
from salesmart.storage.scratch import new_scratch_path
from salesmart.storage.table import FEW_ROWS, Partitioning, Table
from salesmart.warehouse.catalog import publish_view
from salesmart.warehouse.gate import validate_and_publish
from salesmart.warehouse.partitions import BY_MONTH_OF_DATE_KEY

log = logging.getLogger(__name__)

# Metadata key for a table's high-water mark: the latest delivery ingested, committed atomically with the data.
# It is tracked separately from `loaded_timestamp`, which a snapshot load sets to the time of that run.
_HIGH_WATER_MARK_KEY = "delivered_through"
# Metadata key for the version of the erasures table last applied to a raw table.
_ERASURES_VERSION_KEY = "erasures_version"


class DimensionSpec(NamedTuple):
    """A dimension's raw source tables, build function and optional staging table."""

    sources: tuple[str, ...]
    build: Callable[..., DataFrame]
    staging_table: str | None


def _build_customer_dimension(
    direct: DataFrame, type1: DataFrame, type2: DataFrame, resellers: DataFrame
) -> DataFrame:
    return dimensions.customer_dimension(direct, type1.unionByName(type2), resellers)


DIMENSIONS = {
    core.DIM_CHANNEL: DimensionSpec(
        ("channels",), dimensions.channel_dimension, "channels"
    ),
    core.DIM_GEOGRAPHY: DimensionSpec(
        ("geo_cities",), dimensions.geography_dimension, None
    ),
    core.DIM_PRODUCT: DimensionSpec(
        ("products", "geo_cities"), dimensions.product_dimension, "products"
    ),
    core.DIM_SALES_AGENT: DimensionSpec(
        ("resellers",), dimensions.agent_dimension, "resellers"
    ),
    core.DIM_CUSTOMER: DimensionSpec(
        (
            "direct_customers",
            "reseller_type1_sales",
            "reseller_type2_sales",
            "resellers",
        ),
        _build_customer_dimension,
        "customers",
    ),
}

# Staging depends on the lookup dimensions, listed in `Lookups` field order. The others load concurrently with staging.
_LOOKUP_DIMENSIONS = (core.DIM_PRODUCT, core.DIM_CHANNEL, core.DIM_SALES_AGENT)
_NON_LOOKUP_DIMENSIONS = (core.DIM_CUSTOMER, core.DIM_GEOGRAPHY, core.DIM_DATE)


class Warehouse:
    """The tables under `<root>/raw`, `<root>/staging` and `<root>/core`, and the steps that load them.

    If `root` is omitted, a new warehouse is created in the cluster's shared scratch directory. If `database` is set,
    every load ends by publishing the core tables to the Spark catalog, e.g. as `<database>.fact_sales`.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.database = database
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")

    def table(
        self, layer: str, name: str, partitioning: Partitioning | None = None
    ) -> Table:
        return Table(self.spark, f"{self.root}/{layer}/{name}", partitioning)

    def staged(self, feed: SalesFeed) -> Table:
        return self.table("staging", feed.source, BY_MONTH_OF_DATE_KEY)

    def core(self, spec: TableSpec) -> Table:
        return self.table(
            "core", spec.name, BY_MONTH_OF_DATE_KEY if spec == core.FACT_SALES else None
        )

    def erasures(self) -> Table:
        """Return the table of customers whose PII every load redacts. It doesn't exist until the first erasure."""
        return self.table("raw", "erasures")

    def core_tables(self) -> dict[str, DataFrame]:
        """Return the published star schema tables, keyed by name."""
        return {spec.name: self.core(spec).read() for spec in core.CORE_TABLES}

    def create_views(self) -> None:
        """Register the current version of each core table as a temp view. `fact_sales` also exposes `bought_month`."""
        for spec in core.CORE_TABLES:
            self.core(spec).read_with_partition().createOrReplaceTempView(spec.name)

    def publish_names(self, database: str) -> None:
        """Publish the current version of each core table as a view in `database`, visible to other sessions."""
        location = qualify_path(self.spark, f"{self.root}/catalog")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'"
        )
        views = {
            f"{database}.{spec.name}": self.core(spec) for spec in core.CORE_TABLES
        }
        run_concurrently(
            self.spark,
            [partial(publish_view, table, name) for name, table in views.items()],
        )

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List the data folders of superseded versions and interrupted writes, which are safe to delete between loads.

        The agent dimension is excluded: it is tiny, and `load_fact` may need any earlier version of it.
        """
        tables = [
            self.erasures(),
            *[self.table("raw", name) for name in FEED_COLUMNS],
            *[
                self.table("staging", dimension.staging_table)
                for dimension in DIMENSIONS.values()
                if dimension.staging_table
            ],
            *[self.staged(feed) for feed in SALES_FEEDS],
            *[
                self.core(spec)
                for spec in core.CORE_TABLES
                if spec != core.DIM_SALES_AGENT
            ],
        ]
        return [
            folder for table in tables for folder in table.unused_folders(keep_versions)
        ]

    def load(
        self, feeds: Feeds, snapshot: bool = False, full_refresh: bool = False
    ) -> None:
        """Bring the warehouse up to date. Handles initial loads, incremental loads and restarts.

        Dimensions are rebuilt on every run. Only newly delivered sales are staged, and existing sales
        keep the prices and rates they were loaded with.

        Use `snapshot` for feeds delivered as full snapshots: all rows get this run's load timestamp, so
        lookups are rerun for every sale. `full_refresh` discards the stored sales and rebuilds them.
        """
        warehouse = copy(self)
        warehouse.spark = feeds.spark
        warehouse._load(feeds, snapshot, full_refresh)

    def _load(self, feeds: Feeds, snapshot: bool, full_refresh: bool) -> None:
        load_raw = self.append_raw
        if snapshot or full_refresh:
            load_raw = partial(
                self.replace_raw,
                load_time=datetime.now(timezone.utc) if snapshot else None,
            )
        run_concurrently(
            self.spark, [partial(load_raw, feeds, name) for name in FEED_COLUMNS]
        )
        run_concurrently(
            self.spark,
            [partial(self.load_dimension, spec) for spec in _LOOKUP_DIMENSIONS],
        )
        lookups = Lookups(*[self.core(spec).read() for spec in _LOOKUP_DIMENSIONS])

        def stage_feed(feed: SalesFeed) -> None:
            self.load_staging(
                feed,
                self.table("raw", feed.source).read(),
                lookups,
                full_refresh,
                snapshot,
            )

        staging_steps = [partial(stage_feed, feed) for feed in SALES_FEEDS]
        dimension_steps = [
            partial(self.load_dimension, spec) for spec in _NON_LOOKUP_DIMENSIONS
        ]
        run_concurrently(self.spark, staging_steps + dimension_steps)
        self.load_fact()
        if self.database:
            self.publish_names(self.database)

    def replace_raw(
        self, feeds: Feeds, name: str, load_time: datetime | None = None
    ) -> None:
        """Validate a feed's columns, then overwrite its raw table."""
        feeds.verify(name)
        metadata = {
            _HIGH_WATER_MARK_KEY: None,
            _ERASURES_VERSION_KEY: self._erasures_version(name),
        }
        self.table("raw", name).replace(
            self._raw_rows(feeds, name, load_time), notes=metadata
        )

    def append_raw(self, feeds: Feeds, name: str) -> None:
        """Append new deliveries to a raw table, or overwrite the table if its feed is not incremental."""
        if is_incremental_feed(name):
            self.apply_erasures(name)
            append_deliveries(self.table("raw", name), feeds, name, self._raw_rows)
        else:
            self.replace_raw(feeds, name)

    def apply_erasures(self, name: str) -> None:
        """Rewrite a raw table to redact erased customers' PII, unless the current erasures were already applied."""
        table = self.table("raw", name)
        version = self._erasures_version(name)
        if (
            version
            and table.exists()
            and table.version().notes.get(_ERASURES_VERSION_KEY) != version
        ):
            table.replace(
                redact_pii(table.read(), name, self.erasures().read()),
                notes={_ERASURES_VERSION_KEY: version},
            )

    def load_dimension(self, spec: TableSpec) -> None:
        """Rebuild a dimension from the raw layer and publish it if it passes schema and primary key validation."""
        dimension_df = (
            build_date_dimension(self.spark)
            if spec == core.DIM_DATE
            else self._stage_dimension(DIMENSIONS[spec])
        )
        audit = validate_and_publish(self.core(spec), spec, dimension_df)
        log.info("Published %s with %d rows", spec.name, audit.row_count)

    def load_staging(
        self,
        feed: SalesFeed,
        raw_df: DataFrame,
        lookups: Lookups,
        rebuild: bool = False,
        restage: bool = False,
    ) -> None:
        """Upsert the raw rows delivered after the high-water mark into the feed's staging table.

        `restage` reprocesses all raw rows, and `rebuild` also discards the existing staged rows. For `load_fact`, each
        version records the load timestamp range of its new rows and the versions of the last restage and full build.
        """
        table = self.staged(feed)
        current_version = table.version()
        high_water_mark = (
            None
            if rebuild or restage
            else current_version.notes.get(_HIGH_WATER_MARK_KEY)
        )
        new_rows_df = raw_df.filter(
            is_after(
                "delivered_at", high_water_mark and parse_utc_timestamp(high_water_mark)
            )
        )
        delivered_through, *load_times = collect_timestamp_aggregates(
            new_rows_df,
            F.max("delivered_at"),
            F.min("loaded_timestamp"),
            F.max("loaded_timestamp"),
        )
        is_full_build = rebuild or current_version.number == 0
        if not is_full_build and not delivered_through:
            return

        metadata = {
            _HIGH_WATER_MARK_KEY: _format_timestamp(delivered_through),
            "load_times": [_format_timestamp(ts) for ts in load_times],
        }
        staged_df = to_staging_rows(feed, match_raw_sales(feed, new_rows_df, lookups))
        if is_full_build:
            table.replace(
                staged_df,
                notes=metadata | {"built_in": current_version.number + 1},
                clustered=True,
            )
        else:
            range_filter = build_batch_range_filter(new_rows_df, *feed.keys)
            restated_keys = feed.keys if restage else ()
            if restage:
                metadata["restaged_in"] = current_version.number + 1
            table.upsert(
                staged_df,
                feed.keys,
                search_where=range_filter,
                notes=metadata,
                clustered=True,
                restates=restated_keys,
            )
        log.info(
            "Staged the deliveries of %s after %s, up to %s",
            feed.source,
            high_water_mark,
            delivered_through,
        )

    def load_fact(self) -> None:
        """Load the fact table from staging, assigning keys based on the current agent dimension.

        The result is equivalent to upserting all of staging by `sales_key`, but only keys whose rows may
        have changed are written. The fact table records its source table versions, so it catches up even
        if the run that staged the rows was interrupted. Rebuilding a staging table also rebuilds the fact table.
        If most rows were restaged, all rows are written, since identifying the unchanged ones would cost more.
        """
        fact_table = self.core(core.FACT_SALES)
        agent_table = self.core(core.DIM_SALES_AGENT)
        staging_versions = {
            feed.label: self.staged(feed).version() for feed in SALES_FEEDS
        }
        source_versions = {
            "staging_versions": {
                label: version.number for label, version in staging_versions.items()
            },
            "staging_built_in": {
                label: version.notes["built_in"]
                for label, version in staging_versions.items()
            },
            "agents_version": agent_table.version().number,
        }
        agents_df = agent_table.read()
        staged_dfs = run_concurrently(
            self.spark, [self.staged(feed).read for feed in SALES_FEEDS]
        )
        staged_df = union_staging_tables(
            dict(zip(SALES_FEEDS, staged_dfs, strict=True))
        )

        loaded_versions = fact_table.version().notes
        # Staging has the same partitioning as the fact table, so a full write needs no shuffle.
        all_facts_df = core.FACT_SALES.select_from(
            assign_fact_keys(staged_df, agents_df)
        )
        if (
            loaded_versions.get("staging_built_in")
            != source_versions["staging_built_in"]
        ):
            fact_table.replace(all_facts_df, notes=source_versions, clustered=True)
        elif self._mostly_restaged_since(
            loaded_versions["staging_versions"], staged_df
        ):
            fact_table.upsert(
                all_facts_df,
                [core.FACT_SALES.key],
                notes=source_versions,
                clustered=True,
                restates=SALES_KEY_IDS,
            )
        else:
            is_new = self._staged_since(loaded_versions["staging_versions"])
            previous_agents_df = agent_table.read(loaded_versions["agents_version"])
            changed_df, range_filter = get_fact_changes(
                staged_df,
                is_new,
                previous_agents_df,
                agents_df,
                BY_MONTH_OF_DATE_KEY.gather,
            )
            updates_df = core.FACT_SALES.select_from(changed_df)
            fact_table.upsert(
                updates_df,
                [core.FACT_SALES.key],
                search_where=range_filter,
                notes=source_versions,
                clustered=True,
            )
        log.info(
            "Published %s from staging versions %s",
            core.FACT_SALES.name,
            source_versions["staging_versions"],
        )

    def _raw_rows(
        self, feeds: Feeds, name: str, load_time: datetime | None = None
    ) -> DataFrame:
        raw_df = read_raw_feed(feeds, name, load_time)
        return (
            redact_pii(raw_df, name, self.erasures().read())
            if self._erasures_version(name)
            else raw_df
        )

    def _erasures_version(self, name: str) -> int:
        """Return the erasures table's version, or 0 if the raw table has no PII or no erasure has been recorded."""
        return self.erasures().version().number if name in PII_COLUMNS_BY_TABLE else 0

    def _stage_dimension(self, dimension: DimensionSpec) -> DataFrame:
        dimension_df = dimension.build(
            *[self.table("raw", source).read() for source in dimension.sources]
        )
        if dimension.staging_table is None:
            return dimension_df
        staging_table = self.table("staging", dimension.staging_table)
        staging_table.replace(dimension_df)
        return staging_table.read()

    def _mostly_restaged_since(
        self, versions: dict[str, int], staged_df: DataFrame
    ) -> bool:
        """Return whether most unioned staging rows are newer than `versions`. Counts rows only after a snapshot load."""
        restage_versions = {
            feed.label: self.staged(feed).version().notes.get("restaged_in", 0)
            for feed in SALES_FEEDS
        }
        if all(
            version_number <= versions[label]
            for label, version_number in restage_versions.items()
        ):
            return False
        new_count, total_count = staged_df.agg(
            count_if(self._staged_since(versions)), count("*")
        ).collect()[0]
        return total_count - new_count <= FEW_ROWS * total_count

    def _staged_since(self, versions: dict[str, int]) -> Column:
        """Build a predicate matching unioned staging rows written after the given version of their feed's table."""
        is_new = lit(False)
        for feed in SALES_FEEDS:
            table = self.staged(feed)
            for version_number in range(versions[feed.label], table.version().number):
                min_load_time, max_load_time = map(
                    parse_utc_timestamp,
                    table.version(version_number + 1).notes["load_times"],
                )
                is_new |= (col("feed") == feed.label) & col("loaded_timestamp").between(
                    min_load_time, max_load_time
                )
        return is_new


def append_deliveries(
    table: Table,
    feeds: Feeds,
    name: str,
    read_feed: Callable[[Feeds, str], DataFrame] = getitem,
) -> tuple[datetime | None, datetime | None]:
    """Validate and append feed rows delivered after the table's high-water mark. Return the old and new marks.

    The table is scanned for its high-water mark only if its metadata has none. Skips the write if already up to date.
    """
    current_version = table.version()
    if stored_high_water_mark := current_version.notes.get(_HIGH_WATER_MARK_KEY):
        high_water_mark = parse_utc_timestamp(stored_high_water_mark)
    else:
        high_water_mark = (
            get_high_water_mark(table.read(), "delivered_at")
            if current_version.folders
            else None
        )
    feeds.verify(name, after=high_water_mark)
    new_rows_df = read_feed(feeds, name).filter(
        is_after("delivered_at", high_water_mark)
    )
    new_high_water_mark = (
        get_high_water_mark(new_rows_df, "delivered_at") or high_water_mark
    )
    if (
        current_version.number == 0
        or _format_timestamp(new_high_water_mark) != stored_high_water_mark
    ):
        table.append(
            new_rows_df,
            notes={_HIGH_WATER_MARK_KEY: _format_timestamp(new_high_water_mark)},
        )
    return high_water_mark, new_high_water_mark


def _format_timestamp(timestamp: datetime | None) -> str | None:
    return timestamp and timestamp.isoformat()
