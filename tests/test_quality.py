"""Tests for data quality checks, quarantine, feed profiling and product name repair."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salesmart.plans.sales import SALE_ID_COLUMNS
from salesmart.quality.product_names import repair_product_names
from salesmart.quality.profile import LARGE_FEEDS, profile_feeds
from salesmart.quality.quarantine import publish_validated_fact
from salesmart.quality.suite import (
    DataTest,
    DataTestError,
    accepted_values,
    not_null,
    positive,
    require_passed,
    run_tests,
    unique,
)
from salesmart.storage.scratch import create_local_dataframe
from salesmart.storage.table import Table
from tests.comparing import edit_distance, run_sql, collect_tuples
from tests.made_up import (
    direct_sale,
    flat_sale,
    default_dimension_rows,
    nested_sale,
    product,
    write_feeds,
)


def test_each_data_test_type_reports_its_failure_count(spark):
    rows = [
        ("a", 1.0),
        ("a", 0.0),
        ("a", -1.0),
        ("b", None),
        ("c", 2.0),
        ("c", 2.0),
        (None, 2.0),
        (None, 2.0),
    ]
    tests = [
        not_null("items", "name"),
        unique("items", "name"),
        accepted_values("items", "name", ["b", "c"]),
        positive("items", "price"),
        DataTest("items", "price", "below_ten", "price >= 10"),
    ]
    results_df = run_tests(
        {"items": create_local_dataframe(spark, rows, "name string, price double")},
        tests,
    )
    assert dict(collect_tuples(results_df, "test_name", "failures")) == {
        "not_null": 2,
        "unique": 2,
        "accepted_values": 1,
        "positive": 2,
        "below_ten": 0,
    }
    with pytest.raises(
        DataTestError, match=r"4 data tests failed: items.name accepted_values \(1\)"
    ):
        require_passed(results_df)


def test_every_sale_is_either_validated_or_quarantined_with_its_reasons(
    spark, tmp_path
):
    feed_rows = default_dimension_rows() | {
        "products": [
            product(),
            product("P2", "Twin"),
            product("P3", "Twin"),
            product("P4", "Lost", city="Nowhere"),
        ],
        "direct_sales": [
            *[direct_sale(1)] * 2,
            *[direct_sale(2, amount=-1.0), direct_sale(2, at="2023-04-01")],
            direct_sale(
                3,
                day="2030-12-31",
                qty=2**31,
                amount=0.0004,
                product="P9",
                channel=None,
            ),
            direct_sale(4, product="P4"),
        ],
        "reseller_type1_sales": [
            flat_sale(7, 1),
            flat_sale(7, 2, product="Twin"),
            flat_sale(7, 3),
            flat_sale(8, 1),
        ],
        "reseller_type2_sales": [nested_sale(7, 3)],
    }
    fact_df = publish_validated_fact(
        spark, write_feeds(tmp_path, **feed_rows), str(tmp_path)
    )
    assert collect_tuples(fact_df, "sales_agent_key", "transaction_id") == [
        (0, 1),
        (0, 2),
        (7, 1),
    ]
    assert collect_tuples(
        Table(spark, str(tmp_path / "sales_quarantine")).read(),
        *SALE_ID_COLUMNS,
        "reasons",
        "qty",
    ) == [
        ("direct", 0, 3, "date,qty,amount,product,channel", 2**31),
        ("direct", 0, 4, "city", 1),
        ("type1", 7, 2, "product", 1),
        ("type1", 7, 3, "key", 1),
        ("type1", 8, 1, "agent", 1),
        ("type2", 7, 3, "key", 1),
    ]


@pytest.mark.parametrize("feeds", ["small_feeds", "odd_feeds", "empty_feeds"])
def test_profile_matches_python_reference(spark, request, feeds):
    feed_dir = request.getfixturevalue(feeds)
    expected = []
    for name in LARGE_FEEDS:
        table = pq.read_table(f"{feed_dir}/{name}.parquet").flatten()
        for column in table.schema:
            non_null_values = table[column.name].drop_null().to_pylist()
            distinct_values = {
                value if value == value else "NaN" for value in non_null_values
            }
            text_metrics = (None, None, None)
            if pa.types.is_string(column.type):
                padded_count = sum(text != text.strip(" ") for text in non_null_values)
                text_metrics = (
                    non_null_values.count(""),
                    padded_count,
                    max(map(len, non_null_values), default=None),
                )
            expected.append(
                (
                    name,
                    column.name,
                    len(table),
                    len(table) - len(non_null_values),
                    len(distinct_values),
                    *text_metrics,
                )
            )
    assert collect_tuples(profile_feeds(spark, feed_dir)) == sorted(expected)


@pytest.mark.parametrize("feeds", ["small_feeds", "odd_feeds", "empty_feeds"])
def test_product_name_repair_matches_brute_force_search(spark, request, feeds):
    def normalize_name(name):
        return re.sub(" +", " ", name.lower()).strip(" ")

    feed_dir = request.getfixturevalue(feeds)
    catalogue = run_sql(
        feed_dir, "FROM (${current_products}) WHERE name IS NOT NULL"
    ).to_pylist()
    reseller_sales = run_sql(
        feed_dir,
        "FROM (${current_sales}) WHERE feed != 'direct' AND product IS NOT NULL",
    )
    expected = []
    for name, sale_count in Counter(reseller_sales["product"].to_pylist()).items():
        if all(name != candidate["name"] for candidate in catalogue):
            distance, product_id = min(
                (
                    edit_distance(
                        normalize_name(name), normalize_name(candidate["name"])
                    ),
                    candidate["product_id"],
                )
                for candidate in catalogue
            )
            expected.append(
                (
                    name,
                    sale_count,
                    *((product_id, distance) if distance <= 2 else (None, None)),
                )
            )
    assert collect_tuples(repair_product_names(spark, feed_dir)) == sorted(expected)
