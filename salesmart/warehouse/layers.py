"""Jobs that each load one warehouse table and return its stored contents.

Each job takes the feed directory and, optionally, the warehouse directory. All jobs are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.concurrency import run_concurrently
from salesmart.plans import core_tables as core
from salesmart.plans.core_tables import TableSpec
from salesmart.plans.fact import match_feed_sales, with_fact_columns
from salesmart.plans.matching import Lookups
from salesmart.plans.raw import read_raw_feed
from salesmart.plans.sales import DIRECT, SALES_FEEDS, TYPE1, TYPE2, SalesFeed
from salesmart.plans.staging import union_staging_tables
from salesmart.sources.feeds import Feeds
from salesmart.storage.scratch import materialize
from salesmart.warehouse.mart import DIMENSIONS, Warehouse
from salesmart.warehouse.partitions import BY_MONTH_OF_DATE

# Staging jobs run one incremental load for the deliveries before each cutoff, then a final load for the rest.
STAGING_CUTOFFS = ("2024-07-01",)


def load_raw_direct_sales(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the direct sales feed into the raw layer, with a 32-bit quantity and a load timestamp."""
    return _load_raw(Feeds(spark, feed_dir), output_dir, DIRECT.source)


def load_raw_type1_sales(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the flat reseller feed into the raw layer, with a load timestamp."""
    return _load_raw(Feeds(spark, feed_dir), output_dir, TYPE1.source)


def load_raw_type2_sales(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the nested reseller feed and load it into the raw layer, with a load timestamp."""
    return _load_raw(Feeds(spark, feed_dir), output_dir, TYPE2.source)


def load_raw_customers(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the direct customer feed into the raw layer, with a load timestamp."""
    return _load_raw(Feeds(spark, feed_dir), output_dir, "direct_customers")


def load_dim_geography(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    city_list: str | None = None,
) -> DataFrame:
    """Load the geography dimension, reading cities from the CSV file `city_list` if given."""
    return _load_dimension(
        Feeds(spark, feed_dir, city_list=city_list), output_dir, core.DIM_GEOGRAPHY
    )


def load_dim_channel(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the channel dimension through the raw and staging layers."""
    return _load_dimension(Feeds(spark, feed_dir), output_dir, core.DIM_CHANNEL)


def load_dim_product(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the product dimension: each product's current name, price and city, keyed by a hash of its id."""
    return _load_dimension(Feeds(spark, feed_dir), output_dir, core.DIM_PRODUCT)


def load_dim_sales_agent(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the sales agent dimension: each reseller's current name and commission rate, plus a row for direct sales."""
    return _load_dimension(Feeds(spark, feed_dir), output_dir, core.DIM_SALES_AGENT)


def load_dim_customer(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the customer dimension from the direct customers and the buyers in both reseller feeds."""
    return _load_dimension(Feeds(spark, feed_dir), output_dir, core.DIM_CUSTOMER)


def load_dim_date(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate and load the date dimension. Unlike the other dimensions, it needs no feed."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.load_dimension(core.DIM_DATE)
    return warehouse.core(core.DIM_DATE).read()


def stage_direct_sales(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = STAGING_CUTOFFS,
) -> DataFrame:
    """Incrementally stage the direct sales, looking up product and channel by id."""
    return _stage(Feeds(spark, feed_dir), output_dir, [DIRECT], cutoffs)[0]


def stage_type1_sales(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = STAGING_CUTOFFS,
) -> DataFrame:
    """Incrementally stage the flat reseller sales, looking up product and channel by name and adding commission."""
    return _stage(Feeds(spark, feed_dir), output_dir, [TYPE1], cutoffs)[0]


def stage_type2_sales(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = STAGING_CUTOFFS,
) -> DataFrame:
    """Stage the nested reseller sales like the flat ones, retaining the source product name and date."""
    return _stage(Feeds(spark, feed_dir), output_dir, [TYPE2], cutoffs)[0]


def stage_all_sales(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bring the three staging tables up to date and write their union with a common schema.

    This copy is for tools that can't union the tables themselves. The warehouse load unions them at read time.
    """
    warehouse = Warehouse(spark, output_dir)
    staged_dfs = _stage(Feeds(spark, feed_dir), warehouse.root, SALES_FEEDS, ())
    table = warehouse.table("staging", "all_sales")
    table.replace(
        union_staging_tables(dict(zip(SALES_FEEDS, staged_dfs, strict=True))).drop(
            "feed"
        )
    )
    return table.read()


def load_fact_sales(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the fact table, or upsert into it by `sales_key`, directly from the feeds, bypassing raw and staging."""
    feeds = Feeds(spark, feed_dir)
    _verify_sales_and_lookups(feeds, SALES_FEEDS)
    fact_df = with_fact_columns(BY_MONTH_OF_DATE.cluster(match_feed_sales(feeds)))
    table = Warehouse(spark, output_dir).core(core.FACT_SALES)
    table.upsert(
        core.FACT_SALES.select_from(fact_df), [core.FACT_SALES.key], clustered=True
    )
    return table.read()


def _load_raw(feeds: Feeds, output_dir: str | None, name: str) -> DataFrame:
    warehouse = Warehouse(feeds.spark, output_dir)
    warehouse.replace_raw(feeds, name)
    # Except in snapshot loads, `delivered_at` duplicates the load timestamp.
    return warehouse.table("raw", name).read().drop("delivered_at")


def _load_dimension(feeds: Feeds, output_dir: str | None, spec: TableSpec) -> DataFrame:
    warehouse = Warehouse(feeds.spark, output_dir)
    sources = DIMENSIONS[spec].sources
    run_concurrently(
        feeds.spark, [partial(warehouse.replace_raw, feeds, name) for name in sources]
    )
    warehouse.load_dimension(spec)
    return warehouse.core(spec).read()


def _stage(
    feeds: Feeds,
    output_dir: str | None,
    sales_feeds: Sequence[SalesFeed],
    cutoffs: Sequence[str],
) -> list[DataFrame]:
    """Incrementally stage each sales feed. All loads join to the current dimensions, which are materialized once."""
    _verify_sales_and_lookups(feeds, sales_feeds)
    spark = feeds.spark
    warehouse = Warehouse(feeds.spark, output_dir)
    materialize_steps = [
        partial(materialize, dimension_df, "lookup")
        for dimension_df in Lookups.from_feeds(feeds)
    ]
    lookups = Lookups(*run_concurrently(spark, materialize_steps))

    def stage_feed(feed: SalesFeed) -> DataFrame:
        for cutoff in [*cutoffs, None]:
            warehouse.load_staging(
                feed, read_raw_feed(feeds.until(cutoff), feed.source), lookups
            )
        return warehouse.staged(feed).read()

    return run_concurrently(spark, [partial(stage_feed, feed) for feed in sales_feeds])


def _verify_sales_and_lookups(feeds: Feeds, sales_feeds: Sequence[SalesFeed]) -> None:
    feed_names = [
        *(feed.source for feed in sales_feeds),
        "products",
        "geo_cities",
        "channels",
        "resellers",
    ]
    run_concurrently(feeds.spark, [partial(feeds.verify, name) for name in feed_names])
