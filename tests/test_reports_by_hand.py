"""Test the reports against hand-calculated results for five synthetic sales."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from salesmart.customers import value
from salesmart.functions.days import parse_utc_timestamp
from salesmart.history import corrections, members, prices
from salesmart.quality.deliveries import overwritten_sales
from salesmart.reports import products, rollups, trends
from salesmart.warehouse.upkeep import archive_deliveries
from tests.comparing import collect_tuples
from tests.made_up import (
    channel,
    city,
    customer,
    direct_sale,
    flat_sale,
    product,
    reseller,
    write_feeds,
)

EMAIL = "one@example.test"


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    """Write feeds where P1's price and the reseller's commission rate rise on 1 March 2023. The current sales are:

    agent  buyer  day         product  channel   qty  amount
    0      1      2023-01-02  P1       web       3    5       (corrected from 6)
    0      1      2023-03-01  P2       web       1    10
    0      2      2024-01-03  P1       web       5    15
    7      email  2023-02-28  P1       in-store  4    8
    7      email  2023-03-01  P1       in-store  -1   -2
    """
    reseller_fields = {"channel": "in-store", "email": EMAIL}
    return write_feeds(
        tmp_path_factory.mktemp("reports"),
        channels=[channel(1, "web"), channel(2, "in-store")],
        geo_cities=[city(1, "Aven"), city(2, "Corr", country="Sudland")],
        resellers=[reseller(7, 0.25), reseller(7, 0.5, at="2023-03-01T23:00")],
        products=[
            product(),
            product(price=3.0, at="2023-03-01T23:00"),
            product("P2", "Mill", 10.0, city="Corr"),
            product("P3", "Moor"),
        ],
        direct_customers=[
            customer(1, email=" One@example.test"),
            customer(2, email="two@example.test"),
        ],
        direct_sales=[
            direct_sale(1, at="2023-01-03", day="2023-01-02", qty=3, amount=6.0),
            direct_sale(1, at="2024-08-01", day="2023-01-02", qty=3, amount=5.0),
            direct_sale(2, at="2023-04-06", product="P2", amount=10.0),
            direct_sale(
                3, at="2024-01-04", day="2024-01-03", qty=5, amount=15.0, buyer=2
            ),
        ],
        reseller_type1_sales=[
            flat_sale(7, 1, day="2023-02-28", qty=4, amount=8.0, **reseller_fields),
            flat_sale(7, 2, qty=-1, amount=-2.0, **reseller_fields),
        ],
    )


def test_sales_cube(spark, feed_dir):
    cube = collect_tuples(rollups.sales_cube(spark, feed_dir))
    assert [row for row in cube if row[0] in (0, 3, 7)] == [
        (0, 20231, 0, "web", 2, 4, 15, 1),
        (0, 20231, 7, "in-store", 2, 3, 6, 1),
        (0, 20241, 0, "web", 1, 5, 15, 1),
        (3, 20231, None, None, 4, 7, 21, 2),
        (3, 20241, None, None, 1, 5, 15, 1),
        (7, None, None, None, 5, 12, 36, 3),
    ]
    assert [sum(row[6] for row in cube if row[0] == level) for level in range(8)] == [
        36
    ] * 8


def test_geography_rollup(spark, feed_dir):
    assert collect_tuples(rollups.geography_rollup(spark, feed_dir)) == [
        (0, None, None, None, 5, 12, 36, None),
        (1, "North", None, None, 5, 12, 36, 1.0),
        (2, "North", "Norland", None, 4, 11, 26, 26 / 36),
        (2, "North", "Sudland", None, 1, 1, 10, 10 / 36),
        (3, "North", "Norland", 1, 4, 11, 26, 1.0),
        (3, "North", "Sudland", 2, 1, 1, 10, 1.0),
    ]


def test_channel_mix(spark, feed_dir):
    assert collect_tuples(
        rollups.channel_mix(spark, feed_dir).filter("bought_month = 202303")
    ) == [
        ("direct", 202303, 0, 10, 0, 0, 1.0),
        ("type1", 202303, -2, 0, 0, 0, 0.0),
    ]


def test_commission_statements_use_current_rate_and_restatement_uses_historical_rate(
    spark, feed_dir
):
    assert collect_tuples(rollups.commission_statements(spark, feed_dir)) == [
        (7, 202302, "Kiosk", 0.5, 1, 8, 0, 8, 4.0, 4.0),
        (7, 202303, "Kiosk", 0.5, 1, 0, -2, -2, -1.0, 3.0),
    ]
    restated = collect_tuples(prices.commission_restatement(spark, feed_dir))
    assert restated == [(7, 202302, 1, 0, 4.0, 2.0), (7, 202303, 1, 0, -1.0, -1.0)]


def test_revenue_restatement_and_change_feed(spark, feed_dir):
    assert collect_tuples(
        corrections.revenue_restatement(spark, feed_dir).filter("feed = 'direct'")
    ) == [
        ("direct", 202301, 1, 1, 6, 5, -1),
        ("direct", 202303, 0, 1, 0, 10, 10),
        ("direct", 202401, 1, 1, 15, 15, 0),
    ]
    day = date(2023, 1, 2)
    changes = collect_tuples(corrections.write_sales_change_feed(spark, feed_dir))
    assert changes == [("direct", 0, 1, "update", "amount", day, day, 3, 3, 6, 5)]


def test_sales_are_compared_to_list_price_as_of_sale_date(spark, feed_dir):
    assert collect_tuples(prices.sales_at_list_price(spark, feed_dir)) == [
        ("direct", 0, 1, "P1", 2, 3, 1),
        ("direct", 0, 2, "P2", 10, 10, 0),
        ("direct", 0, 3, "P1", 3, 3, 0),
        ("type1", 7, 1, "P1", 2, 3, 0),
        ("type1", 7, 2, "P1", 3, 3, -1),
    ]


def test_product_history_and_price_change_effect(spark, feed_dir):
    changed_at = parse_utc_timestamp("2023-03-01T23:00")
    assert collect_tuples(
        members.product_history(spark, feed_dir).filter("product_id = 'P1'")
    ) == [
        (
            "P1",
            1,
            "Harbour",
            "Aven",
            2.0,
            parse_utc_timestamp("2022-01-01"),
            changed_at,
            False,
        ),
        ("P1", 2, "Harbour", "Aven", 3.0, changed_at, None, True),
    ]
    assert collect_tuples(prices.price_change_effect(spark, feed_dir)) == [
        ("P1", changed_at, 2, 3, 4, -1, 8, -2)
    ]


def test_top_products_abc_classes_and_next_purchases(spark, feed_dir):
    assert collect_tuples(products.top_products_per_country(spark, feed_dir)) == [
        (2023, "Norland", 1, "P1", "Harbour", 11, 6),
        (2023, "Sudland", 1, "P2", "Mill", 10, 1),
        (2024, "Norland", 1, "P1", "Harbour", 15, 5),
    ]
    expected_classes = [
        ("P1", 4, 26, 1, 26 / 36, "A"),
        ("P2", 1, 10, 2, 1.0, "A"),
        ("P3", 0, 0, None, None, "D"),
    ]
    assert collect_tuples(products.abc_classes(spark, feed_dir)) == expected_classes
    assert collect_tuples(products.products_bought_next(spark, feed_dir)) == [
        ("P1", 1, "P2", 1)
    ]


def test_daily_sales_and_weekly_year_over_year(spark, feed_dir):
    daily_metrics = {
        row[:2]: row[2:] for row in collect_tuples(trends.daily_sales(spark, feed_dir))
    }
    assert len(daily_metrics) == 2 * 367
    assert daily_metrics[7, date(2023, 3, 1)] == (1, -2, 6, 6)
    assert daily_metrics[7, date(2023, 3, 7)] == (0, 0, -2, 6)
    assert daily_metrics[7, date(2023, 4, 1)] == (0, 0, 0, 0)
    assert collect_tuples(
        trends.weekly_year_over_year(spark, feed_dir).filter("channel_name = 'web'")
    ) == [
        (202301, "web", date(2023, 1, 2), 1, 5, None, None),
        (202309, "web", date(2023, 2, 27), 1, 10, None, None),
        (202401, "web", date(2024, 1, 1), 1, 15, 5, 3.0),
    ]


def test_customer_lifetime_summary_and_rfm_scores(spark, feed_dir):
    assert collect_tuples(value.lifetime_summary(spark, feed_dir)) == [
        (0, "1", 2, 4, 15, date(2023, 1, 2), date(2023, 3, 1), 2, 58, "web"),
        (0, "2", 1, 5, 15, date(2024, 1, 3), date(2024, 1, 3), 1, None, "web"),
        (7, EMAIL, 2, 3, 6, date(2023, 2, 28), date(2023, 3, 1), 2, 1, "in-store"),
    ]
    expected = [
        (0, "1", 672, 2, 15, 1, 2, 2),
        (0, "2", 364, 1, 15, 4, 1, 2),
        (7, EMAIL, 672, 2, 6, 1, 2, 1),
    ]
    assert collect_tuples(value.rfm_scores(spark, feed_dir)) == expected


def test_archive_log(spark, feed_dir):
    april = parse_utc_timestamp("2023-04-06")
    august = parse_utc_timestamp("2024-08-01")
    assert collect_tuples(
        archive_deliveries(spark, feed_dir).filter("feed = 'direct'").drop("feed")
    ) == [
        (1, None, 0, None, 0),
        (2, None, 2, april, 2),
        (3, april, 0, april, 2),
        (4, april, 2, august, 4),
    ]


def test_anomaly_threshold_is_twice_the_median_plus_ten(spark, tmp_path):
    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(61)]
    counts = [12] * 56 + [34, 33, 1, 2, 12]
    sale_dates = [
        str(day) for day, count in zip(days, counts, strict=True) for _ in range(count)
    ]
    feed_dir = write_feeds(
        tmp_path,
        direct_sales=[direct_sale(i, day=day) for i, day in enumerate(sale_dates)],
    )
    expected = [
        ("direct", days[56], 34, 12.0, "spike"),
        ("direct", days[58], 1, 12.0, "drop"),
    ]
    assert collect_tuples(trends.daily_anomalies(spark, feed_dir)) == expected


def test_reports_sales_overwritten_by_transaction_id_collisions_across_resellers(
    spark, tmp_path
):
    sales = [
        flat_sale(7, 1, amount=5.0),
        flat_sale(7, 2),
        flat_sale(8, 2),
        flat_sale(8, 1, at="2023-04-01"),
    ]
    overwritten_df = overwritten_sales(
        spark, write_feeds(tmp_path, reseller_type1_sales=sales)
    )
    assert collect_tuples(overwritten_df) == [
        ("type1", 7, 2, 1, 1, 5),
        ("type1", 8, 2, 2, 0, 0),
    ]
