"""Test feed schema validation and CSV reading and writing for the city list."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException

from salesmart.jobs import get_all_jobs
from salesmart.plans.sales import TYPE2
from salesmart.reports.rollups import sales_cube
from salesmart.sources.city_list import CITY_COLUMNS, read_city_list, write_city_list
from salesmart.sources.feeds import FEED_COLUMNS, Feeds
from salesmart.storage.drift import SchemaDriftError
from salesmart.storage.scratch import create_local_dataframe
from salesmart.storage.table import Table
from salesmart.warehouse.layers import (
    load_dim_date,
    load_fact_sales,
    load_raw_type1_sales,
    load_raw_type2_sales,
    stage_type2_sales,
)
from tests.comparing import assert_same_rows, collect_tuples
from tests.made_up import generate_dirty_feeds, write_feeds

HEADER = "id,cityname,countryname,regionname\n"


def test_city_list_round_trip_preserves_values(spark, tmp_path):
    line_breaks = ["x\ny", "x\r\ny", "x\ry", "\n"]
    names = [
        None,
        "",
        " ",
        " Brük ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "\\",
        '\\"',
        "#1",
        "😀",
        *line_breaks,
    ]
    cities_df = create_local_dataframe(
        spark, [(i, name, name, name) for i, name in enumerate(names)], CITY_COLUMNS
    )
    write_city_list(cities_df.coalesce(1), str(tmp_path / "cities"))
    assert_same_rows(read_city_list(spark, str(tmp_path / "cities")), cities_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_hand_written_city_list_values_are_read_verbatim(spark, tmp_path, line_end):
    path = tmp_path / "cities.csv"
    path.write_bytes(
        f'{HEADER}1,Brük ,"Isles, ""Outer""",\n2,Corr,"",West\n'.replace(
            "\n", line_end
        ).encode()
    )
    assert collect_tuples(read_city_list(spark, str(path))) == [
        (1, "Brük ", 'Isles, "Outer"', None),
        (2, "Corr", "", "West"),
    ]


@pytest.mark.parametrize(
    "content",
    [
        f"{HEADER}one,Aven,Norland,North\n",
        f"{HEADER}1,Aven,Norland\n",
        f"{HEADER}1,Aven,Norland,North,Extra\n",
        f'{HEADER}1,"Av"en",Norland,North\n',
        "id,countryname,cityname,regionname\n1,Norland,Aven,North\n",
    ],
)
def test_malformed_city_list_fails(spark, tmp_path, content):
    """The files are deliberately corrupted for this test."""
    (tmp_path / "cities.csv").write_text(content)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_city_list(spark, str(tmp_path / "cities.csv")).collect()


@pytest.mark.parametrize(
    ("change", "message"),
    [
        (lambda rows: rows.drop("qty"), "qty is absent, expected bigint"),
        (
            lambda rows: rows.withColumn("qty", rows.qty.cast("string")),
            "qty is string, expected bigint",
        ),
        (
            lambda rows: rows.withColumn("customer", rows.customer.dropFields("email")),
            "customer.email is absent",
        ),
    ],
)
def test_feed_with_missing_column_or_type_mismatch_is_rejected(
    spark, odd_feeds, tmp_path, change, message
):
    change(Feeds(spark, odd_feeds)[TYPE2.source]).write.parquet(
        f"{tmp_path}/{TYPE2.source}.parquet"
    )
    feed_dir = write_feeds(tmp_path)
    for load in (load_raw_type2_sales, stage_type2_sales, load_fact_sales):
        with pytest.raises(SchemaDriftError, match=message):
            load(spark, feed_dir, str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()


def write_feeds_with_schema_drift(base_dir, source, alter_schema):
    """Write feeds with valid schemas, then add a file with an altered schema to the `source` feed."""
    feed_dir = write_feeds(base_dir, **generate_dirty_feeds())
    source_table = pq.read_table(f"{feed_dir}/{source}.parquet")
    pq.write_table(
        alter_schema(source_table), f"{feed_dir}/{source}.parquet/z later.parquet"
    )
    return feed_dir


def drop_customer_email(rows):
    customer_struct = rows["customer"].combine_chunks()
    field_names = [
        field.name for field in customer_struct.type if field.name != "email"
    ]
    without_email = pa.StructArray.from_arrays(
        [customer_struct.field(name) for name in field_names], field_names
    )
    return rows.drop_columns("customer").append_column("customer", without_email)


@pytest.mark.parametrize(
    ("change", "message"),
    [
        (lambda rows: rows.drop_columns("qty"), "qty is absent"),
        (lambda rows: rows.drop_columns("delivered_at"), "delivered_at is absent"),
        (
            lambda rows: rows.drop_columns("qty").append_column(
                "qty", rows["qty"].cast("string")
            ),
            "qty is string",
        ),
        (drop_customer_email, "customer.email is absent"),
    ],
)
def test_schema_drift_in_single_file_leaves_table_unchanged(
    spark, odd_feeds, tmp_path, change, message
):
    load_raw_type2_sales(spark, odd_feeds, str(tmp_path))
    with pytest.raises(SchemaDriftError, match=f"z later.parquet: {message}"):
        load_raw_type2_sales(
            spark,
            write_feeds_with_schema_drift(tmp_path, TYPE2.source, change),
            str(tmp_path),
        )
    assert Table(spark, f"{tmp_path}/raw/{TYPE2.source}").version().number == 1


def test_all_publishing_jobs_reject_schema_drift(spark, tmp_path):
    feed_dir = write_feeds(tmp_path, **generate_dirty_feeds())
    for source in FEED_COLUMNS:
        source_table = pq.read_table(f"{feed_dir}/{source}.parquet")
        pq.write_table(
            source_table.remove_column(1),
            f"{feed_dir}/{source}.parquet/z later.parquet",
        )

    def assert_rejects_drift(job):
        with pytest.raises(
            (SchemaDriftError, StreamingQueryException), match="is absent"
        ):
            job(spark, feed_dir)

    publishing_jobs = [
        job
        for job in get_all_jobs().values()
        if "output_dir" in inspect.signature(job).parameters
    ]
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                assert_rejects_drift,
                [job for job in publishing_jobs if job is not load_dim_date],
            )
        )


def test_report_rejects_feed_with_missing_column(spark, odd_feeds, tmp_path):
    Feeds(spark, odd_feeds)["direct_sales"].drop("amount").write.parquet(
        f"{tmp_path}/direct_sales.parquet"
    )
    with pytest.raises(SchemaDriftError, match="amount is absent"):
        sales_cube(spark, write_feeds(tmp_path))
