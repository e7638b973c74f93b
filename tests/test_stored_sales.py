"""Test that jobs return the same rows from a stored sales snapshot as from the full history."""

from __future__ import annotations

from collections import Counter

import pytest

from salesmart.plans.sales import DIRECT, get_current_sales
from salesmart.plans.stored_sales import STORED_SALES_SETTING
from salesmart.reports.rollups import sales_cube
from salesmart.sources.feeds import Feeds
from salesmart.warehouse.upkeep import store_current_sales
from tests.comparing import assert_matches_sql


def count_row_occurrences(df):
    return Counter(map(repr, df.toArrow().to_pylist()))


def test_stale_and_current_snapshots_match_full_recompute(
    spark, small_feeds, odd_feeds, configure, tmp_path
):
    feeds = Feeds(spark, small_feeds)
    snapshot_dir = str(tmp_path)
    other_views = [
        feeds.until("2023-01-01"),
        feeds.until("2024-06-01"),
        Feeds(spark, odd_feeds),
    ]
    expected = count_row_occurrences(get_current_sales(feeds))
    expected_per_view = [
        count_row_occurrences(get_current_sales(view, [DIRECT])) for view in other_views
    ]
    configure({STORED_SALES_SETTING: snapshot_dir})

    first_runs = store_current_sales(
        spark, small_feeds, snapshot_dir, before="2024-01-01"
    ).collect()
    assert 0 < sum(run.sale_count for run in first_runs) < expected.total()
    assert count_row_occurrences(get_current_sales(feeds)) == expected
    assert [
        count_row_occurrences(get_current_sales(view, [DIRECT])) for view in other_views
    ] == expected_per_view

    second_runs = store_current_sales(spark, small_feeds, snapshot_dir).collect()
    assert [run.mark_before for run in second_runs] == [
        run.mark_after for run in first_runs
    ]
    current_df = get_current_sales(feeds)
    assert "Exchange" not in current_df._jdf.queryExecution().executedPlan().toString()
    assert count_row_occurrences(current_df) == expected
    assert_matches_sql(
        sales_cube(spark, small_feeds).toArrow(), small_feeds, "sales_cube"
    )
    with pytest.raises(ValueError, match="other feeds"):
        store_current_sales(spark, odd_feeds, snapshot_dir)


@pytest.mark.parametrize("name", ["odd_feeds", "empty_feeds"])
def test_snapshot_preserves_results_for_dirty_and_empty_feeds(
    spark, request, configure, tmp_path, name
):
    feed_dir = request.getfixturevalue(name)
    expected = count_row_occurrences(get_current_sales(Feeds(spark, feed_dir)))
    assert sum(
        run.sale_count
        for run in store_current_sales(spark, feed_dir, str(tmp_path)).collect()
    ) == len(expected)
    configure({STORED_SALES_SETTING: str(tmp_path)})
    assert count_row_occurrences(get_current_sales(Feeds(spark, feed_dir))) == expected
