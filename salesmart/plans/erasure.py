"""Find long-inactive customers in the raw layer and redact their PII.

An erasure record consists of a `customer_key` and an `erased_through` timestamp. It applies to that customer's rows
delivered at or before the timestamp, so a returning customer's later deliveries are not redacted.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from salesmart.functions.keys import ERASED_KEY, customer_key
from salesmart.operators.joins import union_all
from salesmart.operators.packed_keys import aggregate_by_keys
from salesmart.operators.sieve import sparse_lookup_join
from salesmart.plans.dimensions import CUSTOMER_PII_COLUMNS, DIRECT_AGENT
from salesmart.plans.sales import DIRECT, RESELLER_FEEDS

# PII columns (names and contact details) of each raw table that contains any.
PII_COLUMNS_BY_TABLE = {
    "direct_customers": tuple(CUSTOMER_PII_COLUMNS.values()),
    **{feed.source: tuple(CUSTOMER_PII_COLUMNS) for feed in RESELLER_FEEDS},
}
# A row in any of these tables counts as customer activity at its delivery time.
ACTIVITY_TABLES = (*PII_COLUMNS_BY_TABLE, DIRECT.source)


def find_inactive_customers(
    raw_tables: Mapping[str, DataFrame], cutoff: datetime
) -> DataFrame:
    """Return erasure records for customers whose rows in `ACTIVITY_TABLES` were all delivered before `cutoff`.

    Superseded rows also count as activity. `raw_rows_erased` is the number of rows with PII, including duplicates.
    """
    # Direct sales make up most rows, so pre-aggregate them by id before deriving the incompressible hash key.
    last_sales = (
        raw_tables[DIRECT.source]
        .groupBy("customer_id")
        .agg(F.max("delivered_at").alias("delivered_at"))
    )
    raw_tables = {**raw_tables, DIRECT.source: last_sales}
    activity = union_all(
        raw_tables[name].select(
            _raw_customer_key(raw_tables[name]).alias("customer_key"),
            "delivered_at",
            lit(name in PII_COLUMNS_BY_TABLE).alias("has_details"),
        )
        for name in ACTIVITY_TABLES
    )
    agg_exprs = F.max("delivered_at").alias("erased_through"), count_if(
        "has_details"
    ).alias("raw_rows_erased")
    customers = aggregate_by_keys(activity, ["customer_key"], *agg_exprs)
    return customers.filter(
        (col("erased_through") < cutoff) & (col("raw_rows_erased") > 0)
    )


def redact_pii(df: DataFrame, table_name: str, erasures: DataFrame) -> DataFrame:
    """Return all rows of a raw table, with PII set to null in those covered by an erasure record.

    Reseller customers are identified only by email, so redacted rows retain the customer key in an extra column.
    """
    joined = sparse_lookup_join(
        df.withColumn("customer_key", _raw_customer_key(df)), erasures, ["customer_key"]
    )
    should_redact = coalesce(col("delivered_at") <= col("erased_through"), lit(False))
    redacted_columns = {
        column: when(~should_redact, col(column))
        for column in PII_COLUMNS_BY_TABLE[table_name]
    }
    return joined.withColumns(
        {**redacted_columns, ERASED_KEY: when(should_redact, col("customer_key"))}
    ).drop(*erasures.columns)


def _raw_customer_key(df: DataFrame) -> Column:
    if "reseller_id" in df.columns:
        return customer_key(df, "reseller_id", "customer_email")
    return customer_key(df, lit(DIRECT_AGENT), "customer_id")
