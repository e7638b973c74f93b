"""End-to-end CLI tests: load a source system export, run data tests and query the warehouse."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salesmart.cli import main
from salesmart.jobs import get_all_jobs
from salesmart.plans.dimensions import CUSTOMER_PII_COLUMNS
from salesmart.warehouse.mart import Warehouse
from tests.comparing import collect_tuples
from tests.made_up import direct_sale, write_feeds

# Synthetic buyer details, in the field order shared by all source formats.
DETAILS = [
    "Ana",
    "Berg",
    "ana@example.test",
    "555 0100",
    "1 Quay Row",
    "Aven",
    "Norland",
    "0101",
]


def write_export(folder, amount):
    """Write an export with one sale per format, using the source systems' file and column names."""

    def make_buyer_fields(field_names):
        return dict(zip(field_names, DETAILS, strict=True))

    flat_fields = [
        "First Name",
        "Last Name",
        "Email",
        "Phone",
        "Address",
        "City",
        "Country",
        "Postal Code",
    ]
    rows = {
        "channels": {"channel_name": "web", "channel_id": 2},
        "resellers": {
            "reseller_id": 7,
            "reseller_name": "Kiosk",
            "commission_pct": 0.25,
        },
        "products": {
            "name": "Harbour",
            "city": "Aven ",
            "price": 2.0,
            "product_id": "P1",
        },
        "customers": {
            "customer_id": 1,
            **make_buyer_fields(CUSTOMER_PII_COLUMNS.values()),
        },
        "main": {
            name: value
            for name, value in direct_sale(0, channel=2).items()
            if name != "delivered_at"
        },
        "resellers_type1": {
            "Transaction ID": 0,
            "Reseller ID": 7,
            "Product name": "Harbour",
            "Quantity": 2,
            "Total amount": amount,
            "Sales Channel": "web",
            **make_buyer_fields([f"Customer {field}" for field in flat_fields]),
            "Series City": "Aven ",
            "Created Date": "2020-05-01",
        },
        "resellers_type2": {
            "transactionID": 1,
            "reseller-id": 7,
            "productName": "Harbour",
            "qty": 3,
            "totalAmount": 6.0,
            "salesChannel": "web",
            "customer": make_buyer_fields(
                [
                    "firstname",
                    "lastname",
                    "email",
                    "phone",
                    "address",
                    "city",
                    "country",
                    "postal",
                ]
            ),
            "seriesCity": "Aven ",
            "Created Date": "2020-06-01",
            "date": "20200601",
            "dateCreated": "20200601",
        },
    }
    for name, row in rows.items():
        pq.write_table(pa.Table.from_pylist([row]), folder / f"{name}.parquet")
    (folder / "cities.csv").write_text(
        "id,cityname,countryname,regionname\n1,Aven ,Norland,North\n"
    )


def test_export_is_loaded_tested_and_queried(spark, tmp_path, caplog, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    load_args = [
        "load",
        "--export",
        "--feeds",
        str(tmp_path),
        "--city-list",
        str(tmp_path / "cities.csv"),
        *warehouse_args,
    ]
    write_export(tmp_path, amount=4.0)
    assert main(load_args, spark) == 0
    assert main(["test", *warehouse_args], spark) == 0

    query = """
        SELECT reseller_name, country_name, year_key, sum(total_amount) AS revenue, sum(commissionpaid) AS commission
        FROM fact_sales
        JOIN dim_sales_agent USING (sales_agent_key) JOIN dim_geography USING (geography_key)
        JOIN dim_customer USING (customer_key) JOIN dim_date ON date_key = bought_date_key
        WHERE bought_month >= 202005
        GROUP BY ALL"""
    assert (
        main(["sql", *warehouse_args, "--save", str(tmp_path / "answer"), query], spark)
        == 0
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "answer"))) == [
        ("Direct Sales", "Norland", 2023, 2.0, None),
        ("Kiosk", "Norland", 2020, 10.0, 2.5),
    ]

    write_export(tmp_path, amount=-4.0)
    assert main(load_args, spark) == 0
    assert main(["test", *warehouse_args], spark) == 1
    assert "1 data tests failed: fact_sales.total_amount positive (1)" in caplog.text

    capsys.readouterr()
    assert main(["unused", *warehouse_args, "--keep-versions", "1"], spark) == 0
    unused_folders = capsys.readouterr().out.split()
    active_files = [
        path
        for df in Warehouse(spark, warehouse_args[1]).core_tables().values()
        for path in df.inputFiles()
    ]
    assert any("fact_sales" in folder for folder in unused_folders)
    assert not any(folder in path for folder in unused_folders for path in active_files)


def test_job_options_are_parsed_to_declared_types(spark, tmp_path):
    feed_dir = write_feeds(tmp_path, direct_sales=[direct_sale(1, day="2023-03-01")])
    assert (
        main(
            [
                "run",
                "rfm_scores",
                "--feeds",
                feed_dir,
                "--as-of",
                "2023-03-11",
                "--save",
                f"{feed_dir}/rfm",
            ],
            spark,
        )
        == 0
    )
    assert collect_tuples(
        spark.read.parquet(f"{feed_dir}/rfm"), "buyer", "recency_days"
    ) == [("1", 10)]


def test_streaming_job_runs_and_prints_output_table(spark, tmp_path, capsys):
    feed_dir = write_feeds(tmp_path, direct_sales=[direct_sale(1, product="P-shown")])
    assert (
        main(
            ["run", "ingest_raw_sales", "--feeds", feed_dir, "--files-per-batch", "1"],
            spark,
        )
        == 0
    )
    assert "P-shown" in capsys.readouterr().out


def test_missing_warehouse_is_reported(spark, tmp_path, caplog):
    assert main(["test", "--warehouse", str(tmp_path)], spark) == 1
    assert "No table is published" in caplog.text


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_all_jobs())
