"""Repairs for sales that reference late-arriving dimension members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from salesmart.functions.days import whole_hours_between
from salesmart.functions.keys import surrogate_key
from salesmart.functions.values import sum_money
from salesmart.operators.joins import broadcast_if_small, lookup_join
from salesmart.operators.sieve import BloomFilter
from salesmart.plans.core_tables import DIM_CUSTOMER, DIM_DATE
from salesmart.plans.dates import generate_calendar_days, with_date_attributes
from salesmart.plans.dimensions import DIRECT_AGENT
from salesmart.plans.fact import sales_key, with_fact_columns
from salesmart.plans.matching import (
    join_by_id_or_name,
    build_product_lookup,
    with_agent,
)
from salesmart.plans.sales import (
    DIRECT,
    SALE_ID_COLUMNS,
    get_current_sales,
    get_dated_sales,
    is_direct,
)
from salesmart.sources.feeds import Feeds
from salesmart.storage.scratch import materialize
from salesmart.storage.table import open_output_table, publish
from salesmart.warehouse.gate import validate_and_publish


def repair_late_arriving_members(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair sales that were delivered before their product, reseller or customer.

    Their dimension lookup failed at load time but would succeed now. Writes them to `repaired_sales` with
    corrected keys and commission, and writes the old and new fact keys of sales with a late-arriving reseller
    to `sales_key_changes`. Returns one row per sale and late-arriving member, with the delay in hours.
    """
    feeds = Feeds(spark, feed_dir, strict=True)
    products = build_product_lookup(feeds).join(
        _get_first_delivery_times(feeds["products"], "product"), "product_id"
    )
    sales = with_agent(
        join_by_id_or_name(get_current_sales(feeds), products, "product"), feeds
    ).withColumns(
        {
            "reseller_id": col("agent_id"),
            "customer_id": when(is_direct(), col("buyer").try_cast("long")),
        }
    )
    sales = lookup_join(
        sales,
        broadcast_if_small(_get_first_delivery_times(feeds["resellers"], "reseller")),
        ["reseller_id"],
    )
    # customer_id is skewed (null for reseller sales, shared by walk-ins), so filter to repair candidates before joining.
    customers = _get_first_delivery_times(feeds["direct_customers"], "customer")
    first_sales = (
        feeds[DIRECT.source]
        .groupBy("customer_id")
        .agg(F.min("delivered_at").alias("delivered_at"))
    )
    late_customers = first_sales.join(customers, "customer_id").filter(
        _is_late_arriving("customer")
    )
    sales = BloomFilter.of_keys(late_customers, ["customer_id"]).catch(
        sales, _is_late_arriving("product") | _is_late_arriving("reseller")
    )
    sales = lookup_join(sales, customers, ["customer_id"])

    has_late_member = (
        _is_late_arriving("product")
        | _is_late_arriving("reseller")
        | _is_late_arriving("customer")
    )
    affected_sales = with_fact_columns(sales.filter(has_late_member)).select(
        *SALE_ID_COLUMNS,
        "sales_key",
        "customer_key",
        "product_key",
        "sales_agent_key",
        "commissionpct",
        "commissionpaid",
        "product_id",
        "customer_id",
        "product_known_at",
        "reseller_known_at",
        "customer_known_at",
        "delivered_at",
    )
    repaired_sales = publish(affected_sales, output_dir, "repaired_sales")
    key_changes = repaired_sales.filter(_is_late_arriving("reseller")).select(
        *SALE_ID_COLUMNS,
        sales_key(lit(None)).alias("old_sales_key"),
        col("sales_key").alias("new_sales_key"),
    )
    publish(key_changes, output_dir, "sales_key_changes")

    members = repaired_sales.selectExpr(
        *SALE_ID_COLUMNS,
        "delivered_at",
        """stack(3,
            'product', product_id, product_known_at,
            'reseller', CAST(agent_id AS string), reseller_known_at,
            'customer', CAST(customer_id AS string), customer_known_at
        ) AS (dimension_name, member_id, known_at)""",
    )
    return (
        members.filter(col("known_at") > col("delivered_at"))
        .withColumn("wait_hours", whole_hours_between("delivered_at", "known_at"))
        .drop("delivered_at")
    )


def infer_customers(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create an inferred member for each customer who has direct sales but is missing from the customer feed.

    Inner joins to the customer dimension would drop those sales. Writes the members to `inferred_customers`
    with the dimension's schema and the surrogate keys the real customers will have. Returns the members
    with their sale count, revenue and first-seen time.
    """
    feeds = Feeds(spark, feed_dir, strict=True)
    customer_totals = (
        get_current_sales(feeds, [DIRECT])
        .filter(col("buyer").isNotNull())
        .groupBy(col("buyer").cast("long").alias("customer_id"))
        .agg(
            count("*").alias("sale_count"),
            sum_money("amount").alias("revenue"),
            F.min("delivered_at").alias("first_seen"),
        )
    )
    missing_customers = customer_totals.join(
        feeds["direct_customers"].select("customer_id").distinct(),
        "customer_id",
        "left_anti",
    )
    key_columns = {
        "customer_key": surrogate_key(lit(DIRECT_AGENT), "customer_id"),
        "original_customer_id": col("customer_id"),
        "sales_agent_key": lit(DIRECT_AGENT).cast("long"),
    }
    inferred = materialize(
        missing_customers.withColumns(key_columns).select(
            *key_columns, "sale_count", "revenue", "first_seen"
        ),
        "inferred",
    )
    publish(inferred.to(DIM_CUSTOMER.schema), output_dir, "inferred_customers")
    return inferred


def infer_dates(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `dim_date_extended`: the date dimension plus any out-of-range dates found in current sales.

    An inner join to the fixed calendar drops sales dated 1900 or 2099. This table reports them
    under their outlier year instead, so totals by date reconcile with the fact table.
    """
    sale_dates = get_dated_sales(Feeds(spark, feed_dir, strict=True)).selectExpr(
        "bought_date AS date_value"
    )
    table = open_output_table(spark, output_dir, "dim_date_extended")
    validate_and_publish(
        table,
        DIM_DATE,
        with_date_attributes(
            generate_calendar_days(spark).unionByName(sale_dates).distinct()
        ),
    )
    return table.read()


def _get_first_delivery_times(members: DataFrame, kind: str) -> DataFrame:
    return members.groupBy(f"{kind}_id").agg(
        F.min("delivered_at").alias(f"{kind}_known_at")
    )


def _is_late_arriving(kind: str) -> Column:
    return col(f"{kind}_known_at") > col("delivered_at")
