"""Tests for shuffle volume, storage size and rows per task. All test data is synthetic."""

from __future__ import annotations

import itertools
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, upper, when
from salesmart.learning import recommendations
from salesmart.operators.clustered import clustered_lookup
from salesmart.operators.ordered import with_lag
from salesmart.operators.versions import latest_deliveries, latest_per_key
from salesmart.plans.core_tables import DIM_CUSTOMER, FACT_SALES
from salesmart.plans.dimensions import customer_dimension
from salesmart.plans.erasure import PII_COLUMNS_BY_TABLE, redact_pii
from salesmart.plans.sales import get_current_sales
from salesmart.quality.deliveries import compute_fact_control_totals
from salesmart.quality.quarantine import validate_sales
from salesmart.quality.suite import FACT_TESTS, run_tests
from salesmart.reports.products import products_bought_next
from salesmart.sources.feeds import Feeds
from salesmart.storage.table import Partitioning, Table
from salesmart.warehouse import layers, repairs
from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows, md5, collect_tuples

ROW_COUNT = 20_000
_BYTES_PER_UNIT = {"B": 1, "KiB": 2**10, "MiB": 2**20}


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("salesmart.operators.joins.SMALL_TABLE_BYTES", 0)


@pytest.fixture
def shuffles(capsys):
    """Execute a DataFrame and return (uncompressed bytes, row count) for each shuffle, largest first."""

    def measure_shuffles(df):
        df.toArrow()
        df.explain("formatted")
        pattern = r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=(\S+) (\w+), rowCount=([^,)]+)"
        matches = re.findall(pattern, capsys.readouterr().out)
        return sorted(
            (
                (float(size) * _BYTES_PER_UNIT[unit], float(count))
                for size, unit, count in matches
            ),
            reverse=True,
        )

    return measure_shuffles


@pytest.fixture
def writes(monkeypatch):
    """Capture the DataFrames passed to `Table._write`, in call order."""
    captured, original_write = [], Table._write

    def capture_write(table, df, *args, **kwargs):
        captured.append(df)
        return original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_write", capture_write)
    return captured


@pytest.fixture
def fact(spark):
    key_exprs = [
        f"md5(concat('{name}', id)) AS {name}"
        for name in ("sales_key", "customer_key", "product_key")
    ]
    return spark.range(ROW_COUNT).selectExpr(*key_exprs).to(FACT_SALES.schema)


def test_stored_hash_keys_compress_below_hex_length(spark, fact, tmp_path):
    Table(spark, str(tmp_path)).replace(fact.select("sales_key"))
    assert (
        sum(path.stat().st_size for path in Path(tmp_path).rglob("*.parquet"))
        < 22 * ROW_COUNT
    )


@pytest.mark.parametrize(
    "replaced", ["id % 100 = 0", "id % 100 > 0"], ids=["few", "nearly all"]
)
def test_upsert_shuffles_few_existing_rows(spark, tmp_path, writes, shuffles, replaced):
    table = Table(spark, str(tmp_path), Partitioning("part", "value % 3"))
    existing_df = spark.range(ROW_COUNT).selectExpr("id", "id AS value")
    batch_df = (
        spark.range(2 * ROW_COUNT).filter(replaced).selectExpr("id", "id + 1 AS value")
    )
    table.replace(existing_df)
    table.upsert(batch_df, ["id"])
    assert_same_rows(
        table.read(), existing_df.filter(f"NOT ({replaced})").union(batch_df)
    )
    assert all(count < ROW_COUNT / 10 for _, count in shuffles(writes[-1]))


def test_upsert_with_saturated_bloom_filter_preserves_nulls_duplicates_and_pruned_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("salesmart.operators.sieve._MOST_WORDS", 1)
    key_exprs = ["nullif(id div 2, 7) AS one", "IF(id % 11 = 0, NULL, 1) AS other"]
    existing_df = spark.range(600).selectExpr(*key_exprs, "nullif(id % 4, 0) AS value")
    batch_df = spark.range(0, 400, 7).selectExpr(*key_exprs, "9L AS value")
    table = Table(spark, str(tmp_path), Partitioning("part", "value"))
    table.replace(existing_df)
    table.upsert(
        batch_df,
        ["one", "other"],
        search_where=when(col("one") < 250, col("one") < 200),
    )
    assert_same_rows(
        table.read(),
        existing_df.join(batch_df, ["one", "other"], "left_anti").union(batch_df),
    )


def test_latest_deliveries_shuffles_full_rows_only_for_redelivered_keys(
    spark, shuffles
):
    initial_df = spark.range(ROW_COUNT).selectExpr(
        "id", "repeat(md5(string(id)), 10) AS text", "timestamp(1) AS delivered_at"
    )
    redelivered_df = initial_df.filter("id % 100 = 0").withColumn(
        "delivered_at", expr("timestamp(2)")
    )
    latest_df = latest_deliveries(initial_df.union(redelivered_df), ["id"])
    assert shuffles(latest_df)[0][0] < 50 * ROW_COUNT
    assert_same_rows(latest_df, initial_df.filter("id % 100 > 0").union(redelivered_df))


def test_control_totals_avoid_shuffling_hex_strings(fact, shuffles):
    uppercase_keys_df = fact.withColumn("sales_key", upper("sales_key"))
    assert (
        shuffles(compute_fact_control_totals(fact))[0]
        < shuffles(compute_fact_control_totals(uppercase_keys_df))[0]
    )
    assert collect_tuples(compute_fact_control_totals(fact.union(fact))) == [
        (None, None, 2 * ROW_COUNT, ROW_COUNT, 0)
    ]


def test_only_sales_of_late_arriving_customers_are_shuffled_by_customer(
    spark, tmp_path, writes, capsys
):
    feed_rows = made_up.default_dimension_rows() | {
        "direct_customers": [made_up.customer(1), made_up.customer(2, at="2023-03-03")],
        "direct_sales": [
            made_up.direct_sale(i, buyer=1 if i else 2) for i in range(500)
        ],
        "reseller_type1_sales": [made_up.flat_sale(7, i) for i in range(500)],
    }
    late_df = repairs.repair_late_arriving_members(
        spark, made_up.write_feeds(tmp_path, **feed_rows)
    )
    assert collect_tuples(
        late_df, "transaction_id", "dimension_name", "wait_hours"
    ) == [(0, "customer", 24)]
    writes[0].toArrow()
    writes[0].explain("formatted")
    plan = capsys.readouterr().out
    row_counts = {
        node_id: count
        for count, node_id in re.findall(
            r"rowCount=([^,)]+)\)\n.*- Exchange \((\d+)\)", plan
        )
    }
    customer_exchanges = re.findall(
        r"\((\d+)\) Exchange\n.*\nArguments: hashpartitioning\(xxhash64\(customer_id",
        plan,
    )
    assert [
        float(row_counts[node_id])
        for node_id in customer_exchanges
        if node_id in row_counts
    ] == [1]


def test_task_count_scales_with_feed_size_without_changing_session_config(
    spark, sample_feeds, monkeypatch
):
    monkeypatch.setattr("salesmart.sizing.TASK_BYTES", 64 * 1024)
    original_conf = spark.conf.getAll
    feeds = Feeds(spark, sample_feeds)
    feeds.spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    rows_per_task = [
        count
        for (count,) in collect_tuples(
            get_current_sales(feeds).groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert max(rows_per_task) < sum(rows_per_task) / 6
    assert_matches_sql(
        products_bought_next(spark, sample_feeds), sample_feeds, "products_bought_next"
    )
    assert spark.conf.getAll == original_conf


def test_uniqueness_check_avoids_shuffling_hex_strings(fact, shuffles):
    size_bytes, row_count = shuffles(run_tests({FACT_SALES.name: fact}, FACT_TESTS))[0]
    assert size_bytes / row_count < 42


def test_merge_of_preaggregated_batch_shuffles_few_existing_rows(
    spark, tmp_path, writes, shuffles
):
    def aggregate_max_value(df):
        return df.groupBy("id").agg(F.max("value").alias("value"))

    table = Table(spark, str(tmp_path), Partitioning("part", "value % 3"))
    existing_df = spark.range(ROW_COUNT).selectExpr("id", "id AS value")
    batch_df = spark.range(0, 2 * ROW_COUNT, 100).selectExpr(
        "id", "id + id % 3 - 1 AS value"
    )
    for df in (existing_df, batch_df):
        table.merge(df, ["id"], aggregate_max_value, combined=True)
    assert_same_rows(table.read(), aggregate_max_value(existing_df.union(batch_df)))
    assert all(count < ROW_COUNT / 10 for _, count in shuffles(writes[-1]))


@pytest.fixture
def stored_results(spark, monkeypatch):
    """Capture every DataFrame written to a table or as an intermediate result, in write order."""
    dataframe_cls = type(spark.range(0))
    captured = []
    original_getter = dataframe_cls.write.fget

    def capture_write(df):
        captured.append(df)
        return original_getter(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_write))
    return captured


@pytest.mark.parametrize(
    "brought",
    ["id % 20 > 1", "id >= 500", "id < 50"],
    ids=["most", "mostly new", "few"],
)
@pytest.mark.parametrize("keys", [["one", "other"], ["hash"]], ids=["ids", "hash"])
def test_restating_upsert_matches_regular_upsert(spark, tmp_path, keys, brought):
    df = spark.range(1200).selectExpr(
        "id", "nullif(id div 2, 7) AS one", "IF(id % 11 = 0, NULL, 1) AS other"
    )
    df = df.withColumn("hash", expr("md5(to_json(struct(one, other)))"))
    existing_df = (
        df.filter("id < 600").withColumn("value", expr("nullif(id % 4, 0)")).drop("id")
    )
    batch_df = df.filter(brought).withColumn("value", expr("9L")).drop("id")
    table = Table(spark, str(tmp_path), Partitioning("part", "value"))
    table.replace(existing_df)
    table.upsert(batch_df, keys, restates=["one", "other"])
    assert_same_rows(
        table.read(),
        batch_df.unionByName(existing_df.join(batch_df, keys, "left_anti")),
    )


def test_erasure_shuffles_few_rows_of_unaffected_customers(spark, shuffles):
    pii_exprs = [
        f"md5(string(id)) AS {column}"
        for column in PII_COLUMNS_BY_TABLE["direct_customers"]
    ]
    df = spark.range(ROW_COUNT).selectExpr(
        "id AS customer_id", *pii_exprs, "timestamp(1) AS delivered_at"
    )
    erasures_df = spark.range(0, ROW_COUNT, 100).selectExpr(
        "md5('0-' || id) AS customer_key", "timestamp(1) AS erased_through"
    )
    redacted_df = redact_pii(df, "direct_customers", erasures_df)
    assert all(count < ROW_COUNT / 10 for _, count in shuffles(redacted_df))
    assert_same_rows(
        redacted_df.filter("email IS NOT NULL").select(*df.columns),
        df.filter("customer_id % 100 > 0"),
    )
    assert redacted_df.filter("email IS NULL").count() == ROW_COUNT / 100


def test_customer_dimension_shuffles_full_rows_only_for_redelivered_customers(
    spark, empty_feeds, shuffles
):
    feeds = Feeds(spark, empty_feeds)
    pii_exprs = [
        f"md5(string(id)) AS {column}"
        for column in PII_COLUMNS_BY_TABLE["direct_customers"]
    ]
    df = spark.range(ROW_COUNT + 100).selectExpr(
        f"id % {ROW_COUNT} AS customer_id", *pii_exprs, "timestamp(id) AS delivered_at"
    )
    customers_df = customer_dimension(
        df, feeds["reseller_type1_sales"], feeds["resellers"]
    )
    assert shuffles(customers_df)[0][0] < 50 * ROW_COUNT
    assert collect_tuples(customers_df, "customer_email") == sorted(
        (md5(str(i)),) for i in range(100, ROW_COUNT + 100)
    )


@pytest.mark.parametrize("words", [1, 1000], ids=["overfull sieve", "roomy sieve"])
def test_few_repeats_hint_does_not_change_latest_per_key_result(
    spark, monkeypatch, words
):
    monkeypatch.setattr("salesmart.operators.sieve._MOST_WORDS", words)
    key_exprs = ["nullif(id % 500, 7) AS one", "IF(id % 5 = 0, NULL, 1) AS other"]
    df = spark.range(600).selectExpr(
        *key_exprs, "id AS value", "timestamp(id % 7 div 4) AS delivered_at"
    )
    args = df.union(df.filter("value % 9 = 0")), ["one", "other"], ["value"]
    assert_same_rows(latest_per_key(*args, few_repeats=True), latest_per_key(*args))


def test_direct_sales_are_staged_without_shuffling_ids_as_strings(
    spark, tmp_path, writes, shuffles, monkeypatch
):
    monkeypatch.setattr("salesmart.operators.joins.SMALL_TABLE_BYTES", 2**20)
    sales = [made_up.direct_sale(i, buyer=-(2**62) - i) for i in range(500)]
    feed_dir = made_up.write_feeds(
        tmp_path, **made_up.default_dimension_rows() | {"direct_sales": sales}
    )
    assert_matches_sql(
        layers.stage_direct_sales(spark, feed_dir, cutoffs=()),
        feed_dir,
        "staged_direct_sales",
    )
    size_bytes, row_count = shuffles(writes[0])[0]
    assert size_bytes / row_count < 120


def test_rows_per_file_are_bounded_for_highly_compressible_data(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    df = spark.range(15 * ROW_COUNT).selectExpr("0 AS key", "id")
    lagged_df = with_lag(df, ["key"], ["id"], "id", "previous")
    file_counts_df = (
        spark.read.parquet(*lagged_df.inputFiles())
        .groupBy("_metadata.file_path")
        .count()
    )
    assert (
        max(count for (count,) in collect_tuples(file_counts_df, "count"))
        < 7 * ROW_COUNT
    )
    assert collect_tuples(lagged_df.filter("previous IS DISTINCT FROM id - 1")) == [
        (0, 0, None)
    ]


def test_validation_shuffles_non_duplicate_sales_only_for_the_four_lookups(
    spark, tmp_path, shuffles
):
    sales = [made_up.direct_sale(i) for i in [*range(500), 7, 8]]
    validated_df = validate_sales(
        Feeds(
            spark,
            made_up.write_feeds(
                tmp_path, **made_up.default_dimension_rows() | {"direct_sales": sales}
            ),
        )
    )
    assert [count for _, count in shuffles(validated_df) if count > 100] == [500] * 4
    assert collect_tuples(validated_df, "transaction_id") == [(i,) for i in range(500)]


def test_product_pair_is_counted_once_for_both_association_rules(spark, shuffles):
    purchases_df = spark.range(ROW_COUNT).selectExpr(
        "id div 2 AS customer_id", "id AS item", "DATE '2023-01-01' AS first_bought"
    )
    rules_df = recommendations._mine_association_rules(purchases_df, 0.015)
    assert ROW_COUNT / 2 in [count for _, count in shuffles(rules_df)]
    assert collect_tuples(rules_df) == [
        (item, item ^ 1, 1_000_000 // 21) for item in range(ROW_COUNT)
    ]


def test_staging_uses_one_shuffle_for_product_lookup_and_month_partitioning(
    spark, tmp_path, writes, shuffles
):
    sales = [made_up.direct_sale(i) for i in range(500)]
    feed_dir = made_up.write_feeds(
        tmp_path, **made_up.default_dimension_rows() | {"direct_sales": sales}
    )
    assert_matches_sql(
        layers.stage_all_sales(spark, feed_dir), feed_dir, "staged_sales"
    )
    # The other shuffle is the channel lookup, since broadcast joins are disabled here.
    assert [count for df in writes for _, count in shuffles(df) if count > 100] == [
        500
    ] * 2


def test_banded_staging_of_edge_case_sales_matches_reference_sql(
    spark, odd_feeds, monkeypatch
):
    monkeypatch.setattr("salesmart.operators.clustered._MOST_COPIES", ROW_COUNT)
    monkeypatch.setattr("salesmart.operators.copies.PORTION", 1)
    assert_matches_sql(
        layers.stage_all_sales(spark, odd_feeds), odd_feeds, "staged_sales"
    )


@pytest.mark.parametrize(
    "member_count, times",
    [(500, 1), (ROW_COUNT // 3, 2)],
    ids=["in bands", "too many members"],
)
def test_clustered_lookup_matches_left_join_and_limits_output_files(
    spark, shuffles, member_count, times
):
    partition_expr = (
        "CASE WHEN id < 5 THEN -1 - id WHEN id % 13 > 0 THEN id % 13 END AS part"
    )
    df = spark.range(ROW_COUNT).selectExpr("nullif(id % 700, 3) AS key", partition_expr)
    lookup_df = spark.range(member_count).selectExpr(
        "nullif(id div 2, 5) AS key", "id AS member"
    )
    result_df = clustered_lookup(df, lookup_df, ["key"], col("part"))
    assert [count for _, count in shuffles(result_df) if count >= ROW_COUNT][
        times - 1 :
    ] == [ROW_COUNT]
    assert_same_rows(result_df, df.join(lookup_df, "key", "left"))
    assert result_df.select(spark_partition_id(), "part").distinct().count() == 18


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_clustered_lookup_spreads_single_partition_hot_key_across_tasks(
    spark, configure, monkeypatch, hot_key
):
    configure({"spark.sql.shuffle.partitions": "20"})
    monkeypatch.setattr("salesmart.operators.clustered.ROWS_PER_TASK", 100)
    df = spark.range(ROW_COUNT, numPartitions=20).selectExpr(
        f"IF(id % 10 > 0, {hot_key}, id) AS key", "1 AS part"
    )
    result_df = clustered_lookup(
        df,
        spark.range(100).selectExpr("id AS key", "id AS member"),
        ["key"],
        col("part"),
    )
    rows_per_task = [
        count
        for (count,) in collect_tuples(
            result_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(rows_per_task) == ROW_COUNT and max(rows_per_task) < ROW_COUNT / 4
