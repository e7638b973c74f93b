"""Tests for the output tables that jobs write in addition to the DataFrames they return."""

from __future__ import annotations

from functools import partial

import pyarrow.dataset as ds
import pytest

from salesmart.functions.keys import NULL_PLACEHOLDER
from salesmart.history.corrections import write_sales_change_feed
from salesmart.plans.core_tables import DIM_CUSTOMER
from salesmart.plans.sales import TYPE1
from salesmart.quality.quarantine import publish_validated_fact
from salesmart.quality.suite import DataTest, DataTestError
from salesmart.reports.estimates import count_buyers_by_period, estimate_distinct_buyers
from salesmart.reports.rollups import commission_statements, export_wide_sales
from salesmart.storage.table import Table
from salesmart.warehouse.layers import stage_type1_sales
from salesmart.warehouse.repairs import infer_customers, repair_late_arriving_members
from tests.comparing import assert_same_rows, md5, collect_tuples
from tests.made_up import (
    direct_sale,
    flat_sale,
    default_dimension_rows,
    reseller,
    write_feeds,
)


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    """Write feeds in which customer 2 is missing and reseller 8 arrives after its sale."""
    feed_rows = default_dimension_rows() | {
        "resellers": [reseller(7), reseller(8, rate=0.25, at="2023-06-01")],
        "direct_sales": [
            direct_sale(1),
            direct_sale(2, day="2022-12-31", buyer=2),
            direct_sale(3, day="n/a"),
        ],
        "reseller_type1_sales": [flat_sale(7, 1), flat_sale(8, 1)],
    }
    return write_feeds(tmp_path_factory.mktemp("feeds"), **feed_rows)


def list_partition_folders(table_path):
    return {path.parent.name for path in table_path.rglob("*.parquet")}


def test_commission_statements_are_partitioned_by_reseller(spark, feed_dir, tmp_path):
    commission_statements(spark, feed_dir, str(tmp_path))
    assert list_partition_folders(tmp_path / "commission_statements") == {
        "reseller=7",
        "reseller=8",
    }


def test_wide_export_is_partitioned_by_year(spark, feed_dir, tmp_path):
    export_wide_sales(spark, feed_dir, str(tmp_path))
    assert list_partition_folders(tmp_path / "wide_sales") == {
        "year=2022",
        "year=2023",
        "year=__HIVE_DEFAULT_PARTITION__",
    }


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (commission_statements, "commission_statements"),
        (export_wide_sales, "wide_sales"),
        (partial(write_sales_change_feed, since="2020-01-01"), "sales_changes"),
    ],
)
def test_exports_are_idempotent_and_readable_as_plain_parquet(
    spark, feed_dir, tmp_path, job, name
):
    first_result = job(spark, feed_dir, str(tmp_path)).toArrow()
    job(spark, feed_dir, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / name)).select(*first_result.column_names),
        first_result,
    )
    assert (
        ds.dataset(tmp_path / name, partitioning="hive").count_rows()
        == first_result.num_rows
        > 0
    )
    assert len(list((tmp_path / "_previous").iterdir())) == 1


def test_staging_is_partitioned_by_month(spark, feed_dir, tmp_path):
    stage_type1_sales(spark, feed_dir, str(tmp_path))
    assert list_partition_folders(tmp_path / "staging" / TYPE1.source) == {
        "bought_month=202303"
    }


def test_inferred_customers_match_customer_dimension_schema(spark, feed_dir, tmp_path):
    infer_customers(spark, feed_dir, str(tmp_path))
    inferred_df = Table(spark, str(tmp_path / "inferred_customers")).read()
    assert inferred_df.schema == DIM_CUSTOMER.schema
    assert collect_tuples(inferred_df) == [(md5("0-2"), 2, *[None] * 8, 0)]


def test_late_arriving_reseller_produces_repaired_sales_and_key_changes(
    spark, feed_dir, tmp_path
):
    repair_late_arriving_members(spark, feed_dir, str(tmp_path))
    repaired_df = Table(spark, str(tmp_path / "repaired_sales")).read()
    assert collect_tuples(
        repaired_df, "product_key", "sales_agent_key", "commissionpaid"
    ) == [(md5("P1"), 8, 0.5)]
    key_changes_df = Table(spark, str(tmp_path / "sales_key_changes")).read()
    assert collect_tuples(key_changes_df) == [
        ("type1", 8, 1, md5(f"{NULL_PLACEHOLDER}-1"), md5("8-1"))
    ]


def test_buyer_counts_for_every_period_are_derivable_from_stored_sketches(
    spark, feed_dir, tmp_path
):
    estimate_distinct_buyers(spark, feed_dir, str(tmp_path))
    sketches_df = Table(spark, str(tmp_path / "buyer_sketches")).read()
    assert collect_tuples(sketches_df, "route", "bought_month") == [
        ("direct", 202212),
        ("direct", 202303),
    ]
    buyer_counts = dict(
        collect_tuples(count_buyers_by_period(sketches_df), "period", "buyers")
    )
    assert buyer_counts == {"202212": 1, "202303": 1, "2022": 1, "2023": 1, "all": 2}


def test_validated_fact_is_unchanged_when_a_data_test_fails(
    spark, feed_dir, odd_feeds, tmp_path, monkeypatch
):
    published_df = publish_validated_fact(spark, feed_dir, str(tmp_path))
    monkeypatch.setattr(
        "salesmart.quality.quarantine.FACT_TESTS",
        [DataTest("fact_sales", "qty", "single", "qty > 1")],
    )
    with pytest.raises(DataTestError):
        publish_validated_fact(spark, odd_feeds, str(tmp_path))
    assert_same_rows(
        Table(spark, str(tmp_path / "fact_sales_validated")).read(), published_df
    )
