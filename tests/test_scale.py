"""Test query plans for large and skewed feeds, using small inputs and lowered Spark thresholds."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from salesmart.customers.duplicates import find_near_duplicate_customers
from salesmart.functions.days import parse_utc_timestamp
from salesmart.operators.copies import collapse_hot_key_duplicates, expand_duplicates
from salesmart.operators.hot_keys import SALT, salt_hot_keys
from salesmart.operators.joins import SMALL_TABLE_BYTES, broadcast_if_small, lookup_join
from salesmart.operators.pruning import build_batch_range_filter
from salesmart.operators.versions import latest_deliveries
from salesmart.plans.core_tables import FACT_SALES
from salesmart.plans.fact import get_fact_changes, fact_rows, assign_fact_keys
from salesmart.plans.matching import Lookups
from salesmart.plans.raw import read_raw_feed
from salesmart.plans.sales import SALES_FEEDS, TYPE1, get_current_sales
from salesmart.plans.staging import (
    union_staging_tables,
    match_raw_sales,
    to_staging_rows,
)
from salesmart.sources.feeds import Feeds
from salesmart.storage.scratch import materialize
from salesmart.storage.table import Partitioning, Table
from salesmart.streaming.runner import AVAILABLE_NOW
from salesmart.warehouse.layers import load_fact_sales, stage_type1_sales
from tests.comparing import assert_matches_sql, assert_same_rows, collect_tuples
from tests.made_up import customer, flat_sale, default_dimension_rows, write_feeds

LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(LARGE_SCALE_CONF)


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr("salesmart.operators.joins.SMALL_TABLE_BYTES", 0)


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final adaptive query execution (AQE) plan."""

    def get_final_plan(df):
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(
    spark, hot_rows, final_plan, how
):
    lookup_df = spark.range(30_000).groupBy(col("id").alias("key")).count()
    joined_df = lookup_join(hot_rows, lookup_df, ["key"], how)
    aggregated_df = joined_df.groupBy("key").agg(
        *[F.max(name) for name in joined_df.columns]
    )
    assert "skew=true" in final_plan(aggregated_df)


def test_latest_deliveries_uses_skew_join_for_hot_key(hot_rows, final_plan):
    newer_df = hot_rows.withColumn(
        "delivered_at", lit(parse_utc_timestamp("2024-01-02"))
    )
    older_df = newer_df.filter("key % 10 = 1").withColumn(
        "delivered_at", lit(parse_utc_timestamp("2024-01-01"))
    )
    assert "skew=true" in final_plan(
        latest_deliveries(materialize(newer_df.union(older_df), "copies"), ["key"])
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_hot_key_duplicates_collapse_to_one_row_and_expand_across_partitions(
    hot_rows, monkeypatch
):
    monkeypatch.setattr("salesmart.operators.copies.PORTION", 300)
    df = hot_rows.selectExpr(
        "key", "IF(key = 0 AND payload > '01', NULL, payload) AS payload"
    )
    collapsed_df = collapse_hot_key_duplicates(df, ["key"])
    assert collapsed_df.filter("payload IS NULL").count() == 1
    expanded_df = expand_duplicates(collapsed_df.repartition(20, "key"))
    assert_same_rows(expanded_df, df)
    assert (
        expanded_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 60_000 / 10
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.usefixtures("nothing_is_small")
def test_salted_lookup_matches_unsalted_join(
    spark, hot_rows, configure, final_plan, how
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    df = hot_rows.selectExpr("IF(key % 7 = 1, NULL, key) AS key", "payload")
    lookup_df = spark.range(20_002).selectExpr(
        "nullif(id % 20000, 5) AS key", "id AS member"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert SALT in final_plan(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_salting_spreads_duplicates_and_replicates_only_hot_lookup_keys(
    spark, hot_rows
):
    salted_df, lookup_df = salt_hot_keys(
        hot_rows.select("key"), spark.range(100).toDF("key"), ["key"]
    )
    max_group_size = (
        salted_df.groupBy("key", SALT).count().agg(F.max("count")).first()[0]
    )
    assert max_group_size < 60_000 / 10
    assert collect_tuples(lookup_df.groupBy("key").count().filter("count > 1")) == [
        (0, 7)
    ]


def test_skewed_partition_is_written_by_multiple_tasks(spark, hot_rows, tmp_path):
    table = Table(spark, str(tmp_path), Partitioning("part", "key % 5"))
    table.replace(hot_rows)
    assert len(table.read(partitions=[0]).inputFiles()) >= 4


def test_skew_join_applies_in_streaming_micro_batch(
    spark, hot_rows, final_plan, tmp_path
):
    hot_rows.write.parquet(str(tmp_path / "arrived"))
    stream = spark.readStream.schema(hot_rows.schema).parquet(str(tmp_path / "arrived"))
    lookup_df = spark.range(30_000).toDF("key")
    plans = []
    AVAILABLE_NOW.run_batches(
        stream,
        lambda df: plans.append(final_plan(lookup_join(df, lookup_df, ["key"]))),
        tmp_path,
    )
    assert "skew=true" in plans[0]


@pytest.mark.usefixtures("nothing_is_small")
def test_fact_matches_reference_sql_with_all_lookups_salted(
    spark, odd_feeds, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert_matches_sql(load_fact_sales(spark, odd_feeds), odd_feeds, "fact_rows")


def test_lookup_is_broadcast_only_within_size_threshold(spark, hot_rows, final_plan):
    def get_join_plan(row_count):
        return final_plan(
            lookup_join(
                hot_rows,
                broadcast_if_small(spark.range(row_count).toDF("key")),
                ["key"],
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(100)
    assert "BroadcastHashJoin" not in get_join_plan(SMALL_TABLE_BYTES // 8 + 1)


def test_current_sales_deduplicates_before_single_shuffle_and_prunes_columns(
    spark, small_feeds, final_plan
):
    plan = final_plan(get_current_sales(Feeds(spark, small_feeds)).select("buyer"))
    assert plan.count("Exchange") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "customer:struct<email:string>" in plan
    assert "amount" not in plan


def test_id_range_filter_is_pushed_down_with_many_agents(
    spark, small_feeds, final_plan
):
    batch_df = spark.range(2050, 2150).selectExpr(
        "id AS reseller_id", "1L AS transaction_id"
    )
    sales_df = Feeds(spark, small_feeds)[TYPE1.source]
    plan = final_plan(sales_df.filter(build_batch_range_filter(batch_df, *TYPE1.keys)))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(transaction_id,1\)", plan)


def test_cutoff_filter_is_pushed_down(spark, small_feeds, final_plan):
    plan = final_plan(get_current_sales(Feeds(spark, small_feeds, before="2024-01-01")))
    assert len(re.findall(r"PushedFilters: .*LessThan\(delivered_at", plan)) == len(
        SALES_FEEDS
    )


@pytest.mark.parametrize("feed", SALES_FEEDS, ids=lambda feed: feed.label)
def test_staging_lookups_avoid_nested_loop_joins_on_constant_keys(
    spark, small_feeds, final_plan, feed
):
    feeds = Feeds(spark, small_feeds)
    matched_df = match_raw_sales(
        feed, read_raw_feed(feeds, feed.source), Lookups.from_feeds(feeds)
    )
    assert not re.search(
        "CartesianProduct|NestedLoop", final_plan(to_staging_rows(feed, matched_df))
    )


def test_fact_avoids_python_udfs_and_broadcasts_only_small_dimensions(
    spark, small_feeds, final_plan
):
    plan = final_plan(FACT_SALES.select_from(fact_rows(Feeds(spark, small_feeds))))
    assert plan.count("BroadcastHashJoin") == len(["channels", "cities", "agents"])
    assert not re.search("EvalPython|CartesianProduct|NestedLoop|SinglePartition", plan)


def test_near_duplicate_pairs_for_common_name_are_spread_across_partitions(
    spark, tmp_path
):
    """Use synthetic customers that all share a name and postal code."""
    customers = [
        customer(i, first_name="Walk", last_name="In", postal_code="0")
        for i in range(4000)
    ]
    pairs_df = find_near_duplicate_customers(
        spark, write_feeds(tmp_path, direct_customers=customers)
    )
    partition_sizes = [
        size
        for (size,) in collect_tuples(
            pairs_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == math.comb(4000, 2)
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_incremental_reseller_load_prunes_staging_and_fact_history(
    spark, tmp_path, final_plan
):
    history = [
        flat_sale(reseller_id, transaction_id)
        for reseller_id in (7, 8)
        for transaction_id in range(100)
    ]
    feed_rows = default_dimension_rows() | {
        "reseller_type1_sales": [*history, flat_sale(7, 100, at="2023-04-01")]
    }
    feeds = Feeds(spark, write_feeds(tmp_path, **feed_rows))
    staged_df = union_staging_tables(
        {TYPE1: stage_type1_sales(spark, feeds.folder, cutoffs=())}
    )
    agents = Lookups.from_feeds(feeds).agents

    changes = get_fact_changes(
        staged_df,
        col("loaded_timestamp") >= parse_utc_timestamp("2023-04-01"),
        agents,
        agents,
    )
    staging_scans = re.findall(
        r"PushedFilters: (.*), ReadSchema: .*customer_key", final_plan(changes.rows)
    )
    assert staging_scans and all(
        "GreaterThanOrEqual(transaction_id,100)" in filters for filters in staging_scans
    )
    assert collect_tuples(changes.rows, "sales_agent_key", "transaction_id") == [
        (7, 100)
    ]
    assert (
        assign_fact_keys(staged_df, agents).filter(changes.may_be_replaced).count() == 1
    )
