"""Tests that sketch estimates stay within their documented error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from salesmart.reports.estimates import (
    estimate_amount_quantiles,
    estimate_distinct_buyers,
    estimate_heavy_hitters,
)
from salesmart.sql_text import load_statement
from tests.comparing import run_sql, collect_tuples


@pytest.fixture(params=["sample_feeds", "odd_feeds", "empty_feeds"])
def feed_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_buyers_are_within_five_percent(spark, feed_dir):
    buyers_by_group = defaultdict(list)
    for sale in run_sql(
        feed_dir, "FROM (${current_sales}) WHERE identified AND bought_date IS NOT NULL"
    ).to_pylist():
        month = f"{sale['bought_month']:06}"
        for period in (month, month[:4], "all"):
            buyers_by_group[
                "reseller" if sale["agent_id"] else "direct", period
            ].append((sale["agent_id"], sale["buyer"]))
    actual = collect_tuples(estimate_distinct_buyers(spark, feed_dir))
    assert [row[:3] for row in actual] == sorted(
        (*group, len(buyers)) for group, buyers in buyers_by_group.items()
    )
    for sale_type, period, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(buyers_by_group[sale_type, period])), rel=0.05, abs=2
        )


def test_quantiles_are_observed_amounts_within_half_percent_rank_error(spark, feed_dir):
    amounts_by_group = defaultdict(list)
    query = "FROM (${current_sales}) WHERE amount IS NOT NULL AND bought_date IS NOT NULL ORDER BY amount"
    for sale in run_sql(feed_dir, query).to_pylist():
        amounts_by_group[sale["agent_id"], sale["bought_date"].year].append(
            sale["amount"]
        )
    actual = collect_tuples(estimate_amount_quantiles(spark, feed_dir))
    assert [row[:2] for row in actual] == sorted(amounts_by_group)
    for agent_id, year, count, min_amount, *estimates, max_amount in actual:
        amounts = amounts_by_group[agent_id, year]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(amounts, estimate) >= (quantile - 0.005) * count - 1


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, feed_dir):
    rows = run_sql(feed_dir, load_statement("delivered_sales")).to_pylist()
    feed_counts = Counter(row["feed"] for row in rows)
    key_counts = Counter(
        (row["feed"], column, row[column])
        for row in rows
        for column in ("buyer", "product")
        if row[column] is not None
    )
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(estimate_heavy_hitters(spark, feed_dir))
    }
    assert {
        key for key, count in key_counts.items() if count >= feed_counts[key[0]] * 0.01
    } <= actual.keys()
    for key, (estimate, feed_rows) in actual.items():
        assert feed_rows == feed_counts[key[0]]
        assert key_counts[key] >= feed_rows * 0.005
        assert abs(estimate - key_counts[key]) <= feed_rows * 0.0025
