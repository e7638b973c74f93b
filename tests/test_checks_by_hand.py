"""Tests for data quality checks and dimensions, using a few synthetic rows and hand-computed expected results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from salesmart.functions.days import parse_utc_timestamp
from salesmart.functions.keys import NULL_PLACEHOLDER
from salesmart.quality import deliveries, findings
from salesmart.quality.quarantine import quarantine_sales
from salesmart.warehouse import layers
from tests.comparing import md5, collect_tuples
from tests.made_up import (
    channel,
    city,
    customer,
    direct_sale,
    flat_sale,
    nested_sale,
    product,
    reseller,
    write_feeds,
)

SALE_KEY_COLUMNS = ("sales_agent_key", "transaction_id")


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    """Write feeds with unknown resellers (20, 21), two products named "Mill" and two channels named "fair"."""
    return write_feeds(
        tmp_path_factory.mktemp("checks"),
        channels=[
            channel(1, "web"),
            channel(2, "fair"),
            channel(3, "fair"),
            channel(4, None),
        ],
        geo_cities=[city(1, "Aven")],
        resellers=[
            reseller(7, 0.5),
            reseller(7, 0.0, at="2022-02-01"),
            reseller(8, None),
            reseller(9, 1.5),
        ],
        products=[
            product(),
            product("P2", "Mill", price=0.0),
            product("P3", "Mill"),
            product("P4", "Moor", city="?"),
        ],
        direct_customers=[
            customer(1, email="old@example.test", city="Aven"),
            customer(1, at="2022-02-01", email=""),
        ],
        direct_sales=[
            *[direct_sale(1)] * 2,
            direct_sale(2, amount=-2.0),
            direct_sale(3, amount=0.0),
            direct_sale(3, at="2023-03-20", amount=0.0004),
            direct_sale(4, amount=None, qty=2**31, day="n/a", product="P4"),
            direct_sale(5, buyer=99, day="2031-01-01", amount=7.0),
        ],
        reseller_type1_sales=[
            flat_sale(
                7,
                1,
                amount=0.0004,
                email="a@example.test",
                first_name="Zoe",
                last_name="Berg",
            ),
            flat_sale(8, 1, product="Mill", email="a@example.test"),
            flat_sale(20, 1),
        ],
        reseller_type2_sales=[
            nested_sale(
                7, 2, email="a@example.test", first_name="Ana", last_name="Ström"
            ),
            nested_sale(21, 1, amount=3.0, email="A@example.test"),
        ],
    )


def test_grain_violations_flag_duplicates_ambiguous_names_and_unknown_resellers(
    spark, feed_dir
):
    assert set(collect_tuples(findings.grain_violations(spark, feed_dir))) == {
        (md5("0-1"), 2, 1, 1, 1),
        (md5("8-1"), 2, 1, 2, 1),
        (md5(f"{NULL_PLACEHOLDER}-1"), 2, 2, 1, 1),
    }


def test_misplaced_commissions_flag_only_known_resellers_with_null_rate(
    spark, feed_dir
):
    assert (
        collect_tuples(
            findings.misplaced_commissions(spark, feed_dir),
            *SALE_KEY_COLUMNS,
            "commissionpct",
        )
        == [(8, 1, None)] * 2
    )


def test_non_positive_amounts_flag_refunds_and_reseller_amounts_rounded_to_zero(
    spark, feed_dir
):
    assert collect_tuples(
        findings.non_positive_amounts(spark, feed_dir),
        *SALE_KEY_COLUMNS,
        "total_amount",
    ) == [(0, 2, -2.0), (7, 1, 0.0)]


def test_missing_fact_values_list_null_columns_in_order(spark, feed_dir):
    null_columns = "bought_date_key,geography_key,qty,total_amount"
    assert collect_tuples(findings.missing_fact_values(spark, feed_dir)) == [
        (md5("0-4"), 0, 4, null_columns, 4)
    ]


def test_bad_dimension_values(spark, feed_dir):
    assert collect_tuples(findings.bad_dimension_values(spark, feed_dir)) == [
        ("dim_channel", "accepted_values", "2", "fair", None),
        ("dim_channel", "accepted_values", "3", "fair", None),
        ("dim_channel", "not_null", "4", None, None),
        ("dim_channel", "unique", "2", "fair", None),
        ("dim_channel", "unique", "3", "fair", None),
        ("dim_customer", "not_null", md5(f"20-{NULL_PLACEHOLDER}"), None, None),
        ("dim_product", "positive", md5("P2"), None, 0.0),
        ("dim_sales_agent", "range", "9", None, 1.5),
    ]


def test_broken_relationships(spark, feed_dir):
    assert collect_tuples(findings.broken_relationships(spark, feed_dir)) == [
        ("agent", "20", 1, 2),
        ("agent", "21", 1, 3),
        ("customer", md5("0-99"), 1, 7),
        ("date", "20310101", 1, 7),
    ]


def test_ambiguous_names(spark, feed_dir):
    expected = [("channel", "fair", 2, 0, 0), ("product", "Mill", 2, 1, 1)]
    assert collect_tuples(findings.ambiguous_names(spark, feed_dir)) == expected


def test_quarantine_reports_all_failure_reasons(spark, feed_dir):
    assert collect_tuples(
        quarantine_sales(spark, feed_dir), "agent_id", "transaction_id", "reasons"
    ) == [
        (0, 2, "amount"),
        (0, 3, "amount"),
        (0, 4, "date,qty,amount,city"),
        (0, 5, "date"),
        (7, 1, "amount"),
        (8, 1, "product,agent"),
        (20, 1, "agent"),
        (21, 1, "agent"),
    ]


def test_reconciliation_accounts_for_every_delivered_row(spark, feed_dir):
    assert collect_tuples(
        deliveries.reconcile_feeds_with_fact(spark, feed_dir).filter(
            "agent_id IN (0, 8)"
        )
    ) == [
        ("direct", 0, 7, 1, 1, 5, 0, 6, Decimal(7), Decimal(9)),
        ("type1", 8, 1, 0, 0, 1, 1, 2, Decimal(2), Decimal(4)),
    ]


def test_direct_feed_change_log_and_delivery_lags(spark, feed_dir):
    assert collect_tuples(
        deliveries.delivery_change_log(spark, feed_dir).filter("feed = 'direct'")
    ) == [
        ("direct", parse_utc_timestamp("2023-03-02"), 6, 1, 5, 0, 0),
        ("direct", parse_utc_timestamp("2023-03-20"), 1, 0, 0, 1, 0),
    ]
    lags_df = deliveries.delivery_lags(spark, feed_dir).filter("feed = 'direct'")
    assert collect_tuples(lags_df) == [
        ("direct", 0, 5, 1, 1, 0, parse_utc_timestamp("2023-03-20"), 18 * 24)
    ]


def test_customer_dimension_uses_latest_direct_row_and_min_reseller_values(
    spark, feed_dir
):
    pii_columns = (
        "customer_first_name",
        "customer_last_name",
        "customer_email",
        "customer_city",
    )
    customers_df = layers.load_dim_customer(spark, feed_dir)
    assert set(
        collect_tuples(
            customers_df,
            "customer_key",
            "original_customer_id",
            *pii_columns,
            "sales_agent_key",
        )
    ) == {
        (md5("0-1"), 1, None, None, "", None, 0),
        (md5("7-a@example.test"), None, "Ana", "Berg", "a@example.test", None, 7),
        (md5("8-a@example.test"), None, None, None, "a@example.test", None, 8),
        (md5(f"20-{NULL_PLACEHOLDER}"), None, None, None, None, None, None),
        (md5("21-A@example.test"), None, None, None, "A@example.test", None, None),
    }


def test_agent_and_product_dimensions(spark, feed_dir):
    agents = [
        (0, 0, "Direct Sales", None),
        (7, 7, "Kiosk", 0.0),
        (8, 8, "Kiosk", None),
        (9, 9, "Kiosk", 1.5),
    ]
    assert collect_tuples(layers.load_dim_sales_agent(spark, feed_dir)) == agents
    products = [
        ("P1", "Harbour", 1, 2.0),
        ("P2", "Mill", 1, 0.0),
        ("P3", "Mill", 1, 2.0),
        ("P4", "Moor", None, 2.0),
    ]
    assert set(collect_tuples(layers.load_dim_product(spark, feed_dir))) == {
        (md5(row[0]), *row) for row in products
    }
