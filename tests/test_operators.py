"""Tests for the generic operators, using hand-written cases and brute-force reference results."""

from __future__ import annotations

import random
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc

from salesmart.functions.days import parse_utc_timestamp
from salesmart.operators.as_of import build_daily_periods
from salesmart.operators.components import connected_components
from salesmart.operators.frequent import most_frequent
from salesmart.operators.hot_keys import estimate_frequent_keys
from salesmart.operators.joins import semi_join, lookup_join, anti_join
from salesmart.operators.ordered import compute_running_totals, with_lag
from salesmart.operators.pruning import build_batch_range_filter
from salesmart.operators.versions import (
    detect_changed_versions,
    get_high_water_mark,
    is_after,
    latest_deliveries,
    latest_per_key,
)
from salesmart.storage.scratch import create_local_dataframe
from tests.comparing import linked_groups, collect_dicts, collect_tuples

JAN, FEB, MAR, APR = (parse_utc_timestamp(f"2024-0{month}-01") for month in range(1, 5))
DELIVERY_SCHEMA = "id bigint, value string, delivered_at timestamp"


def test_joins_keep_all_matches_and_never_match_null_keys(spark):
    df = create_local_dataframe(
        spark, [(1, "a"), (2, "b"), (3, None), (4, "c")], "id int, name string"
    )
    lookup_df = create_local_dataframe(
        spark, [("a", 10), ("a", 11), (None, 12), ("c", 13)], "name string, member int"
    )
    assert collect_tuples(lookup_join(df, lookup_df, ["name"]), "id", "member") == [
        (1, 10),
        (1, 11),
        (2, None),
        (3, None),
        (4, 13),
    ]
    assert collect_tuples(semi_join(df, lookup_df, ["name"]), "id") == [(1,), (4,)]
    assert collect_tuples(anti_join(df, lookup_df, ["name"]), "id") == [(2,), (3,)]


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id is int in the rows but bigint"):
        lookup_join(
            create_local_dataframe(spark, [(1,)], "id int"), spark.range(2), ["id"]
        )


def test_latest_per_key_breaks_ties_by_smallest_value_with_nulls_last(spark):
    rows = [
        (1, "a", JAN),
        (1, None, FEB),
        (1, "c", FEB),
        (1, "b", FEB),
        (2, "a", JAN),
        (2, None, FEB),
    ]
    latest_df = latest_per_key(
        create_local_dataframe(spark, rows, DELIVERY_SCHEMA), ["id"], ["value"]
    )
    assert collect_tuples(latest_df) == [(1, "b", FEB), (2, None, FEB)]


def test_latest_deliveries_preserves_duplicates(spark):
    rows = [
        (1, "old", JAN),
        (1, "old", JAN),
        (1, "new", FEB),
        (1, "new", FEB),
        (2, "only", JAN),
    ]
    assert (
        collect_tuples(
            latest_deliveries(
                create_local_dataframe(spark, rows, DELIVERY_SCHEMA), ["id"]
            )
        )
        == rows[2:]
    )


def test_change_detection_skips_unchanged_rows_and_resumes_from_existing_versions(
    spark,
):
    deliveries = [
        (1, None, JAN),
        (1, None, JAN),
        (1, None, FEB),
        (1, "b", MAR),
        (1, None, APR),
    ]
    df = create_local_dataframe(spark, deliveries, DELIVERY_SCHEMA)
    columns = ("version", "value", "delivered_at")
    expected = [(1, None, JAN), (2, "b", MAR), (3, None, APR)]
    assert (
        collect_tuples(detect_changed_versions(df, ["id"], ["value"]), *columns)
        == expected
    )
    existing_df = detect_changed_versions(
        df.filter(col("delivered_at") < APR), ["id"], ["value"]
    )
    assert (
        collect_tuples(
            detect_changed_versions(df, ["id"], ["value"], existing_df).filter(
                "is_new"
            ),
            *columns,
        )
        == expected[2:]
    )


def test_high_water_mark_is_exclusive_and_none_for_empty_input(spark):
    df = create_local_dataframe(spark, [(1, "a", JAN), (2, "b", FEB)], DELIVERY_SCHEMA)
    assert get_high_water_mark(df, "delivered_at") == FEB
    assert get_high_water_mark(df.filter("false"), "delivered_at") is None
    assert [
        df.filter(is_after("delivered_at", watermark)).count()
        for watermark in (None, JAN, FEB)
    ] == [2, 1, 0]


def test_batch_range_filter_keeps_all_candidate_matches(spark):
    def apply_range_filter(batch_rows, *group_cols):
        batch_df = create_local_dataframe(spark, batch_rows, "agent bigint, id bigint")
        return collect_tuples(
            existing_df.filter(build_batch_range_filter(batch_df, "id", *group_cols))
        )

    rows = [
        (agent, row_id)
        for agent in (-1, 7)
        for row_id in (-(2**63), 1, 2, 3, 2**63 - 1)
    ]
    existing_df = create_local_dataframe(spark, rows, "agent bigint, id bigint")
    assert apply_range_filter(
        [(7, 1), (7, 3), (-1, -(2**63)), (None, 2), (7, None)], "agent"
    ) == [rows[0], (7, 1), (7, 2), (7, 3)]
    assert apply_range_filter([(7, 2)]) == [(-1, 2), (7, 2)]
    assert apply_range_filter([]) == apply_range_filter([], "agent") == []
    assert apply_range_filter([(agent, 1) for agent in range(500)], "agent") == rows


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000, numPartitions=12).selectExpr(
        "'all' AS part",
        "CASE WHEN id < 100000 THEN NULL WHEN id % 4 = 0 THEN -1 WHEN id % 50 = 1 THEN -2 ELSE id END AS number",
        "string(number) AS text",
    )
    (result,) = collect_dicts(most_frequent(df, "part", ["number", "text"], 3))
    assert result["total"] == 300_000
    for name, values in {"number": [None, -1, -2], "text": [None, "-1", "-2"]}.items():
        assert [entry["item"] for entry in result[name]] == values
        assert [entry["count"] for entry in result[name]] == pytest.approx(
            [100_000, 50_000, 4_000], abs=300
        )
    assert estimate_frequent_keys(df.filter("number = 0"), ["number"]) == ({}, 0)
    assert estimate_frequent_keys(spark.range(100_000), ["id"]).total == 100_000


def test_daily_periods_cover_all_dates_and_use_last_value_per_day(spark):
    rows = [
        (1, "z", JAN),
        (1, "a", parse_utc_timestamp("2024-01-01T23:59")),
        (1, "a", FEB),
        (1, None, MAR),
    ]
    periods_df = build_daily_periods(
        create_local_dataframe(spark, rows, DELIVERY_SCHEMA), "id", "value"
    )
    assert collect_tuples(periods_df, "to_day", "from_day", "value") == [
        (date(2024, 1, 1), None, None),
        (date(2024, 3, 1), date(2024, 1, 1), "a"),
        (None, date(2024, 3, 1), None),
    ]


@pytest.fixture
def several_slices(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


@pytest.mark.usefixtures("several_slices")
def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(-5, 9)) for i in range(200)]
    totals = compute_running_totals(
        create_local_dataframe(spark, rows, "id int, amount int"),
        [desc("amount"), "id"],
        {"so_far": col("amount")},
    )
    ids, amounts = zip(*sorted(rows, key=lambda row: (-row[1], row[0])), strict=True)
    assert dict(collect_tuples(totals.rows, "id", "so_far")) == dict(
        zip(ids, accumulate(amounts), strict=True)
    )
    assert totals.grand_totals == {"so_far": sum(amounts)}


@pytest.mark.usefixtures("several_slices")
def test_with_lag_handles_hot_key_spanning_multiple_partitions(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", "z", None]), step, rng.choice([None, step]))
        for step in range(300)
    ]
    last_by_key, expected = {}, {}
    for key, step, value in rows:
        expected[step], last_by_key[key] = last_by_key.get(key), value
    df = create_local_dataframe(spark, rows, "key string, step int, value int")
    lagged_df = with_lag(df, ["key"], ["step"], "value", "was")
    assert dict(collect_tuples(lagged_df, "step", "was")) == expected


def test_connected_components_handles_long_chain_hub_and_random_edges(spark):
    rng = random.Random(5)
    chain_edges = [
        (node, f"chain-{link}") for node in range(150) for link in (node, node + 1)
    ]
    hub_edges = [(node, "hub") for node in range(200, 400)]
    random_edges = [
        (rng.randrange(390, 600), rng.choice([None, f"link-{rng.randrange(90)}"]))
        for _ in range(300)
    ]
    edges = chain_edges + hub_edges + random_edges + hub_edges
    expected = [
        (node, min(group), len(group))
        for group in linked_groups(edges)
        for node in group
        if len(group) > 1
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "node int, link string")
    )
    assert collect_tuples(
        components_df, "node", "component", "component_size"
    ) == sorted(expected)
