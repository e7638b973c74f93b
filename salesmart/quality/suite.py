"""Data quality tests for the core layer.

Tests run as aggregate expressions rather than separate queries: all row-level tests on a table share
one scan, and all tests on the distinct values of a column share one shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    least,
    lit,
    struct,
)

from salesmart.operators.joins import union_all
from salesmart.operators.packed_keys import aggregate_by_keys
from salesmart.plans.core_tables import DIMENSION_TABLES
from salesmart.plans.dimensions import DIRECT_AGENT
from salesmart.sources.feeds import Feeds
from salesmart.warehouse.mart import Warehouse

# The company's sales channels.
ACCEPTED_CHANNELS = ("in-store", "web", "mobile app")

REQUIRED_FACT_COLUMNS = (
    "bought_date_key",
    "channel_key",
    "customer_key",
    "geography_key",
    "product_key",
    "qty",
    "sales_key",
    "total_amount",
)


@dataclass(frozen=True)
class DataTest:
    """A data quality test defined by a SQL failure predicate. A null result does not count as a failure.

    The predicate is evaluated per row or, with `per_value`, per distinct non-null value of the column,
    whose count is available as `occurrences`. With `yes_or_no`, the failure count is capped at one.
    """

    table: str
    column: str
    name: str
    fails_when: str
    per_value: bool = False
    yes_or_no: bool = False


class DataTestError(ValueError):
    """At least one data test failed."""


def not_null(table: str, column: str) -> DataTest:
    return DataTest(table, column, "not_null", f"{column} IS NULL")


def unique(table: str, column: str) -> DataTest:
    return DataTest(table, column, "unique", "occurrences > 1", per_value=True)


def positive(table: str, column: str) -> DataTest:
    return DataTest(table, column, "positive", f"{column} <= 0")


def accepted_values(table: str, column: str, values: Sequence[str]) -> DataTest:
    values_sql = ", ".join(map(repr, values))
    return DataTest(
        table,
        column,
        "accepted_values",
        f"{column} NOT IN ({values_sql})",
        per_value=True,
    )


CHANNEL_NAME_TESTS = (
    not_null("dim_channel", "channel_name"),
    unique("dim_channel", "channel_name"),
    accepted_values("dim_channel", "channel_name", ACCEPTED_CHANNELS),
)
PRICE_POSITIVE = positive("dim_product", "product_price")
RATE_IN_RANGE = DataTest(
    "dim_sales_agent", "commission_pct", "range", "commission_pct NOT BETWEEN 0 AND 1"
)
EMAIL_PRESENT = not_null("dim_customer", "customer_email")
AMOUNT_POSITIVE = positive("fact_sales", "total_amount")
COMMISSION_NULL_ONLY_DIRECT = DataTest(
    "fact_sales",
    "commissionpct",
    "null_only_direct",
    f"(sales_agent_key = {DIRECT_AGENT}) != (commissionpct IS NULL)",
)

FACT_TESTS = (
    unique("fact_sales", "sales_key"),
    DataTest(
        "fact_sales",
        "sales_key",
        "grain",
        "occurrences > 1",
        per_value=True,
        yes_or_no=True,
    ),
    *[not_null("fact_sales", column) for column in REQUIRED_FACT_COLUMNS],
    AMOUNT_POSITIVE,
    COMMISSION_NULL_ONLY_DIRECT,
)
DIMENSION_TESTS = (
    *[
        test(table.name, table.key)
        for table in DIMENSION_TABLES
        for test in (unique, not_null)
    ],
    unique("dim_date", "date_value"),
    not_null("dim_date", "date_value"),
    *CHANNEL_NAME_TESTS,
    PRICE_POSITIVE,
    RATE_IN_RANGE,
    EMAIL_PRESENT,
)
CORE_TESTS = (*DIMENSION_TESTS, *FACT_TESTS)


def run_tests(
    tables: Mapping[str, DataFrame], tests: Sequence[DataTest] = CORE_TESTS
) -> DataFrame:
    """Run every test and return one row per test, with its `failures` count and `passed` flag."""
    tests_by_scan = defaultdict(list)
    for test in tests:
        tests_by_scan[test.table, test.column if test.per_value else None].append(test)
    results = union_all(
        _run_tests_in_one_pass(tables[table], column, group)
        for (table, column), group in tests_by_scan.items()
    )
    return results.withColumn("passed", col("failures") == 0)


def require_passed(results: DataFrame) -> None:
    """Raise a `DataTestError` listing the failed tests in the `run_tests` results, if there are any."""
    failed = results.filter(~col("passed")).collect()
    if failed:
        names = sorted(
            f"{row.table_name}.{row.column_name} {row.test_name} ({row.failures})"
            for row in failed
        )
        raise DataTestError(f"{len(failed)} data tests failed: {', '.join(names)}")


def check_warehouse(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Run all data tests on the published core tables and write the results to `audit/test_results`.

    With `strict`, any failure raises a `DataTestError` after all tests have run and the results are written.
    """
    table = warehouse.table("audit", "test_results")
    table.replace(run_tests(warehouse.core_tables()))
    if strict:
        require_passed(table.read())
    return table.read()


def load_and_check_mart(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the warehouse and run all data tests on the published tables. With `strict`, raise on any failure."""
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse(feeds.spark, output_dir)
    warehouse.load(feeds)
    return check_warehouse(warehouse, strict)


def _run_tests_in_one_pass(
    df: DataFrame, value_column: str | None, tests: Sequence[DataTest]
) -> DataFrame:
    if value_column:
        df = aggregate_by_keys(
            df.dropna(subset=value_column),
            [value_column],
            count("*").alias("occurrences"),
        )
    results = []
    for test in tests:
        failures = count_if(expr(test.fails_when))
        results.append(
            struct(
                lit(test.table).alias("table_name"),
                lit(test.column).alias("column_name"),
                lit(test.name).alias("test_name"),
                (least(failures, lit(1)) if test.yes_or_no else failures).alias(
                    "failures"
                ),
            )
        )
    return df.agg(array(*results).alias("results")).select(inline("results"))
