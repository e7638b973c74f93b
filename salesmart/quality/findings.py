"""Report the rows that fail data quality tests. These jobs read the feeds, so they can run before a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    count,
    inline,
    lag,
    lit,
    size,
    struct,
    when,
)

from salesmart.functions.days import CALENDAR_START_DATE, CALENDAR_END_DATE, date_key
from salesmart.functions.values import to_money, sum_counts, sum_money
from salesmart.operators.joins import lookup_join, union_all
from salesmart.plans import dimensions
from salesmart.plans.core_tables import CORE_TABLES, FACT_SALES
from salesmart.plans.fact import fact_rows, sales_key
from salesmart.plans.matching import Lookups, with_agent
from salesmart.plans.raw import read_reseller_feeds
from salesmart.plans.sales import RESELLER_FEEDS, get_current_sales, is_direct
from salesmart.quality import suite
from salesmart.quality.deliveries import count_rows_per_sale
from salesmart.sources.feeds import Feeds


def grain_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List each fact key that has more than one row, with counts that identify the cause.

    Multiple sales indicate an id collision, and multiple products or channels an ambiguous name; otherwise the rows
    are duplicates. Fact rows are counted without being built, so the check stays cheap regardless of fan-out.
    """
    key_columns = ["transaction_id", "sales_agent_key"]
    feeds = Feeds(spark, feed_dir)

    def count_distinct_matches(dimension: str) -> Column:
        """Return each name's match count once per key. Distinct names match distinct members, so counts are additive."""
        previous_name = lag(dimension).over(
            Window.partitionBy(*key_columns).orderBy(dimension)
        )  # At most two sales per reseller.
        return when(
            ~col(dimension).eqNullSafe(previous_name), col(f"{dimension}_matches")
        )

    # A direct sale never shares its key, so those with a single row can be filtered out before the next shuffle.
    candidates = count_rows_per_sale(feeds).filter(
        ~is_direct() | (col("fact_rows") > 1)
    )
    counts_per_key = (
        with_agent(candidates, feeds)
        .withColumns(
            {
                "products": count_distinct_matches("product"),
                "channels": count_distinct_matches("channel"),
            }
        )
        .groupBy(*key_columns)
        .agg(
            F.sum("fact_rows").alias("row_count"),
            count("*").alias("sale_count"),
            sum_counts("products").alias("product_count"),
            sum_counts("channels").alias("channel_count"),
        )
    )
    return counts_per_key.filter("row_count > 1").select(
        sales_key().alias("sales_key"),
        "row_count",
        "sale_count",
        "product_count",
        "channel_count",
    )


def missing_fact_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List the fact rows with nulls in required columns, along with the names of those columns."""
    null_name_exprs = [
        when(col(column).isNull(), column) for column in suite.REQUIRED_FACT_COLUMNS
    ]
    null_columns = array_compact(array(*null_name_exprs))
    incomplete_rows = fact_rows(Feeds(spark, feed_dir)).filter(
        coalesce(*null_name_exprs).isNotNull()
    )
    return incomplete_rows.select(
        "sales_key",
        "sales_agent_key",
        "transaction_id",
        array_join(null_columns, ",").alias("missing"),
        size(null_columns).alias("missing_count"),
    )


def misplaced_commissions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List the fact rows where a known reseller has no commission rate, or a direct sale has one."""
    return _find_failing_facts(
        Feeds(spark, feed_dir), suite.COMMISSION_NULL_ONLY_DIRECT
    )


def non_positive_amounts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List the fact rows whose amount is zero or negative (a refund)."""
    return _find_failing_facts(Feeds(spark, feed_dir), suite.AMOUNT_POSITIVE)


def bad_dimension_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List the dimension members with an invalid channel name, price or commission rate, or a missing email."""
    feeds = Feeds(spark, feed_dir)
    lookups = Lookups.from_feeds(feeds)
    name_counts = lookups.channels.groupBy("channel_name").agg(
        count("*").alias("occurrences")
    )
    channels = lookup_join(lookups.channels, name_counts, ["channel_name"])
    return union_all(
        [
            *[
                _find_failing_members(channels, test)
                for test in suite.CHANNEL_NAME_TESTS
            ],
            _find_failing_members(lookups.products, suite.PRICE_POSITIVE),
            _find_failing_members(lookups.agents, suite.RATE_IN_RANGE),
            _find_failing_members(
                _build_customer_dimension(feeds), suite.EMAIL_PRESENT
            ),
        ]
    )


def broken_relationships(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List orphaned customer, date and reseller foreign keys in the fact rows, with their row counts and revenue."""
    feeds = Feeds(spark, feed_dir)
    bought_date_key = col("bought_date_key")
    is_in_calendar = bought_date_key.between(
        date_key(lit(CALENDAR_START_DATE)), date_key(lit(CALENDAR_END_DATE))
    )
    candidate_orphans = {
        "customer": col("customer_key"),
        "date": when(~is_in_calendar, bought_date_key),
        "agent": when(col("sales_agent_key").isNull(), col("reseller_id")),
    }
    reference_structs = [
        struct(
            lit(relation).alias("relation"), value.cast("string").alias("missing_value")
        )
        for relation, value in candidate_orphans.items()
    ]
    reference_totals = (
        fact_rows(feeds)
        .withColumn("amount", to_money("total_amount"))
        .select(inline(array(*reference_structs)), "amount")
        .filter(col("missing_value").isNotNull())
        .groupBy("missing_value", "relation")
        .agg(count("*").alias("row_count"), sum_money("amount").alias("revenue"))
    )
    known_customers = _build_customer_dimension(feeds).selectExpr(
        "customer_key AS missing_value", "'customer' AS relation"
    )
    orphaned_keys = reference_totals.join(
        known_customers, ["missing_value", "relation"], "left_anti"
    )
    return orphaned_keys.select("relation", "missing_value", "row_count", "revenue")


def ambiguous_names(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List the names shared by multiple products, channels or cities, and the extra rows join fan-out would add."""
    feeds = Feeds(spark, feed_dir)
    products = dimensions.get_current_products(feeds["products"])
    name_occurrences = union_all(
        df.selectExpr(f"stack({stack_args}) AS (lookup_name, name, members, askers)")
        for df, stack_args in [
            (products, "2, 'product', name, 1, 0, 'city', city, 0, 1"),
            (feeds["channels"], "1, 'channel', channel_name, 1, 0"),
            (feeds["geo_cities"], "1, 'city', cityname, 1, 0"),
            (
                get_current_sales(feeds, RESELLER_FEEDS),
                "2, 'product', product, 0, 1, 'channel', channel, 0, 1",
            ),
        ]
    )
    return (
        name_occurrences.filter(col("name").isNotNull())
        .groupBy("lookup_name", "name")
        .agg(
            sum_counts("members").alias("member_count"),
            sum_counts("askers").alias("affected"),
        )
        .filter(col("member_count") > 1)
        .withColumn("surplus_rows", col("affected") * (col("member_count") - 1))
    )


def find_delivery_conflicts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List the products and resellers that have conflicting records within a single delivery.

    The dimensions break such ties by taking the smallest row, which is deterministic but arbitrary.
    `lowest` and `highest` give the range of prices or rates; `is_current` flags conflicts in the version in use.
    """
    feeds = Feeds(spark, feed_dir)
    key_columns = ["member_id", "member_kind"]
    products = dimensions.clean_products(feeds["products"]).selectExpr(
        "'product' AS member_kind",
        "product_id AS member_id",
        "delivered_at",
        "name",
        "city",
        "price AS number",
    )
    resellers = dimensions.clean_resellers(feeds["resellers"]).selectExpr(
        "'reseller' AS member_kind",
        "CAST(reseller_id AS string) AS member_id",
        "delivered_at",
        "reseller_name AS name",
        "commission_pct AS number",
    )
    deliveries = (
        products.unionByName(resellers, allowMissingColumns=True)
        .distinct()
        .groupBy("member_kind", "member_id", "delivered_at")
        .agg(
            count("*").alias("variants"),
            F.min("number").alias("lowest"),
            F.max("number").alias("highest"),
        )
    )
    is_current = col("delivered_at") == F.max("delivered_at").over(
        Window.partitionBy(*key_columns)
    )
    return deliveries.withColumn("is_current", is_current).filter("variants > 1")


def _build_customer_dimension(feeds: Feeds) -> DataFrame:
    return dimensions.customer_dimension(
        feeds["direct_customers"], read_reseller_feeds(feeds), feeds["resellers"]
    )


def _find_failing_facts(feeds: Feeds, test: suite.DataTest) -> DataFrame:
    return fact_rows(feeds).filter(test.fails_when).select(*FACT_SALES.columns)


def _find_failing_members(members: DataFrame, test: suite.DataTest) -> DataFrame:
    key_column = next(table.key for table in CORE_TABLES if table.name == test.table)
    value = col(test.column)
    null_value = lit(None)
    text_value, number_value = (
        (value, null_value)
        if dict(members.dtypes)[test.column] == "string"
        else (null_value, value)
    )
    return members.filter(test.fails_when).select(
        lit(test.table).alias("table_name"),
        lit(test.name).alias("test_name"),
        col(key_column).cast("string").alias("member_key"),
        text_value.cast("string").alias("text_value"),
        number_value.cast("double").alias("number_value"),
    )
