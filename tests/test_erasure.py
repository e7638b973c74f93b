"""Tests for erasing inactive customers' PII. All data is synthetic; every value to be erased contains 'gone'."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salesmart.cli import main
from salesmart.functions.days import parse_utc_timestamp
from salesmart.functions.keys import NULL_PLACEHOLDER
from salesmart.plans.core_tables import DIM_CUSTOMER, FACT_SALES
from salesmart.plans.erasure import PII_COLUMNS_BY_TABLE
from salesmart.sources.feeds import Feeds
from salesmart.warehouse.erasure import erase_pii, list_folders_to_purge
from salesmart.warehouse.mart import Warehouse
from tests.comparing import assert_same_rows, md5, collect_tuples
from tests.made_up import (
    customer,
    direct_sale,
    flat_sale,
    default_dimension_rows,
    nested_sale,
    write_feeds,
)

EARLY = "2022-12-31T23:59:59.999999"
CUTOFF = "2023-01-01"


class Stopped(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def feeds(spark, tmp_path):
    rows_by_feed = default_dimension_rows() | {
        "direct_customers": [
            *[customer(1, first_name="gone", email="gone@example.test", phone="gone 1")]
            * 2,
            customer(
                1,
                EARLY,
                last_name="gone",
                address="gone",
                city="gone",
                country="gone",
                postal_code="gone",
            ),
            customer(2, first_name="Bo"),
        ],
        # A correction reassigns customer 2's only sale to another buyer, but it still counts as activity.
        "direct_sales": [
            direct_sale(1, EARLY),
            direct_sale(2, CUTOFF, buyer=2),
            direct_sale(2, buyer=3),
        ],
        "reseller_type1_sales": [
            flat_sale(7, 1, EARLY, email="gone@example.test", first_name="gone"),
            flat_sale(7, 2, EARLY, last_name="gone"),
            flat_sale(7, 3, CUTOFF, email="", first_name="Cy"),
            flat_sale(7, 4, EARLY, email="di@example.test", first_name="Di"),
        ],
        "reseller_type2_sales": [
            nested_sale(7, 5, at=EARLY, email="gone@example.test", phone="gone 2"),
            nested_sale(7, 6, at=CUTOFF, email="di@example.test"),
            nested_sale(8, 1, at=EARLY, email="gone.too@example.test"),
        ],
    }
    return Feeds(spark, write_feeds(tmp_path / "feeds", **rows_by_feed))


@pytest.fixture
def warehouse(spark, tmp_path, feeds):
    loaded_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    loaded_warehouse.load(feeds)
    return loaded_warehouse


def find_folders_with_pii(warehouse):
    files = Path(warehouse.root).rglob("*.parquet")
    return {
        str(file.parent)
        for file in files
        if "gone" in str(pq.ParquetFile(file).read().to_pylist())
    }


def test_pii_is_erased_from_all_layers_and_not_restored_by_any_load_mode(
    warehouse, feeds
):
    fact_df = warehouse.core(FACT_SALES).read()
    erased_df = erase_pii(warehouse, parse_utc_timestamp(CUTOFF))
    assert collect_tuples(
        erased_df, "customer_key", "customer_first_name", "erased", "raw_rows_erased"
    ) == sorted(
        [
            (md5("0-1"), None, True, 3),
            (md5("0-2"), "Bo", False, 0),
            (md5("7-gone@example.test"), None, True, 2),
            (md5(f"7-{NULL_PLACEHOLDER}"), None, True, 1),
            (md5("7-"), "Cy", False, 0),
            (md5("7-di@example.test"), "Di", False, 0),
            (md5("8-gone.too@example.test"), None, True, 1),
        ]
    )
    superseded_folders = find_folders_with_pii(warehouse)
    assert superseded_folders == set(list_folders_to_purge(warehouse))

    raw_versions = [
        warehouse.table("raw", name).version() for name in PII_COLUMNS_BY_TABLE
    ]
    assert_same_rows(erase_pii(warehouse, parse_utc_timestamp(CUTOFF)), erased_df)
    assert [
        warehouse.table("raw", name).version() for name in PII_COLUMNS_BY_TABLE
    ] == raw_versions

    for load_options in ({}, {"snapshot": True}, {"full_refresh": True}):
        warehouse.load(feeds, **load_options)
        assert_same_rows(
            warehouse.core(DIM_CUSTOMER).read(), erased_df.select(*DIM_CUSTOMER.columns)
        )
        assert_same_rows(warehouse.core(FACT_SALES).read(), fact_df)
    assert find_folders_with_pii(warehouse) == superseded_folders


def test_load_completes_interrupted_erasure_and_returning_buyer_keeps_same_key(
    warehouse, feeds, monkeypatch
):
    def simulate_crash(*_):
        raise Stopped

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(Warehouse, "apply_erasures", simulate_crash)
        erase_pii(warehouse, parse_utc_timestamp(CUTOFF))

    returning_buyer_sale = flat_sale(
        7, 9, "2024-05-01", email="gone@example.test", last_name="Back"
    )
    write_feeds(Path(feeds.folder), reseller_type1_sales=[returning_buyer_sale])
    warehouse.load(feeds)
    customers_df = warehouse.core(DIM_CUSTOMER).read()
    actual = collect_tuples(
        customers_df,
        "customer_key",
        "customer_first_name",
        "customer_last_name",
        "customer_phone",
    )
    assert len(actual) == 7
    assert {
        (md5("0-1"), None, None, None),
        (md5("7-gone@example.test"), None, "Back", None),
    } <= set(actual)


def test_erase_command_updates_catalog_and_prints_folders_to_purge(
    spark, warehouse, capsys
):
    warehouse.publish_names("after_erasure")
    erase_args = [
        "erase",
        "--warehouse",
        warehouse.root,
        "--inactive-since",
        CUTOFF,
        "--database",
        "after_erasure",
    ]
    assert main(erase_args, spark) == 0
    assert set(capsys.readouterr().out.splitlines()) == find_folders_with_pii(warehouse)
    assert "gone" not in str(collect_tuples(spark.table("after_erasure.dim_customer")))
