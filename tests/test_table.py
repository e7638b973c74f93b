"""Test atomic writes to versioned tables."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc, lit

from salesmart.operators.versions import first_per_key
from salesmart.plans.core_tables import TableSpec
from salesmart.storage.drift import SchemaDriftError
from salesmart.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    create_local_dataframe,
)
from salesmart.storage.table import Partitioning, Table
from salesmart.warehouse.gate import try_publish_candidates, try_append_sales_batches
from tests.comparing import assert_same_rows, collect_tuples

TABLE_SCHEMA = "id bigint, month int, note string"
INITIAL_ROWS = [
    (1, 1, "a"),
    (2, 2, "b"),
    (2, 2, "b"),
    (3, 3, "c"),
    (4, None, "d"),
    (None, 3, "e"),
]


@pytest.fixture(
    params=[None, Partitioning("part", "month")], ids=["whole", "partitioned"]
)
def table(spark, tmp_path, request):
    seeded_table = Table(spark, str(tmp_path / "table"), request.param)
    seeded_table.replace(create_local_dataframe(spark, INITIAL_ROWS, TABLE_SCHEMA))
    return seeded_table


@pytest.fixture
def monthly(spark, tmp_path):
    seeded_table = Table(
        spark, str(tmp_path / "monthly"), Partitioning("part", "month")
    )
    seeded_table.replace(create_local_dataframe(spark, INITIAL_ROWS, TABLE_SCHEMA))
    return seeded_table


def test_upsert_replaces_by_key_and_preserves_duplicate_and_null_keys(spark, table):
    batch = [(2, 5, "x"), (2, 6, "y"), (4, 1, "z"), (9, None, "new"), (None, 3, "f")]
    snapshot_df = table.read()
    table.upsert(create_local_dataframe(spark, batch, TABLE_SCHEMA), ["id"])
    assert_same_rows(
        table.read(),
        create_local_dataframe(
            spark, [(1, 1, "a"), (3, 3, "c"), (None, 3, "e"), *batch], TABLE_SCHEMA
        ),
    )
    assert (
        collect_tuples(snapshot_df)
        == collect_tuples(table.read(version=1))
        == INITIAL_ROWS
    )


def test_upsert_on_composite_key_requires_all_columns_to_match(spark, table):
    table.upsert(
        create_local_dataframe(
            spark, [(1, 1, "x"), (3, 1, "y"), (4, None, "z")], TABLE_SCHEMA
        ),
        ["id", "month"],
    )
    assert [note for (note,) in collect_tuples(table.read(), "note")] == list(
        "bbcdexyz"
    )


def test_empty_batch_leaves_rows_unchanged(spark, table):
    table.upsert(create_local_dataframe(spark, [], TABLE_SCHEMA), ["id"])
    table.append(create_local_dataframe(spark, [], TABLE_SCHEMA))
    assert collect_tuples(table.read()) == INITIAL_ROWS


def test_empty_append_creates_no_folder_or_version(spark, table):
    version_before = table.version()
    table.append(create_local_dataframe(spark, [], TABLE_SCHEMA))
    assert table.version() == version_before


@pytest.mark.parametrize("count", [2, 7, 8, 1000])
def test_latest_version_is_found_without_directory_listing(
    spark, monthly, count, monkeypatch
):
    (manifest_path,) = Path(monthly.path, "versions").glob("0*.json")
    for version in range(2, count + 1):
        manifest_path.with_name(f"{version:010d}.json").write_bytes(
            manifest_path.read_bytes()
        )
    monkeypatch.delattr("salesmart.storage.files.list_names")
    assert (
        monthly.version().number == Table(spark, monthly.path).version().number == count
    )


def test_failed_write_leaves_the_table_intact_and_writable(spark, table):
    fail_last_task_expr = "IF(id = 7, raise_error('lost'), '') AS note"
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "id", "1 AS month", fail_last_task_expr
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(failing_df, ["id"], clustered=True)
    assert collect_tuples(table.read()) == INITIAL_ROWS
    table.append(create_local_dataframe(spark, [(8, 1, "later")], TABLE_SCHEMA))
    assert table.read().count() == len(INITIAL_ROWS) + 1


@pytest.mark.parametrize(
    ("columns", "problem", "column"),
    [
        (["*", "1 AS coupon"], "added", "coupon"),
        (["id", "month"], "missing", "note"),
        (["CAST(id AS int) AS id", "month", "note"], "type", "id"),
    ],
)
def test_batch_with_schema_drift_is_rejected_before_writing(
    monthly, columns, problem, column
):
    batch_df = monthly.read().selectExpr(*columns)
    for write in (monthly.append, lambda df: monthly.upsert(df, ["id"])):
        with pytest.raises(SchemaDriftError) as exc_info:
            write(batch_df)
        assert [drift[:2] for drift in exc_info.value.drifts] == [(problem, column)]
    assert monthly.version().number == 1
    assert monthly.unused_folders() == []


def test_append_resolves_reordered_columns_by_name(spark, table):
    table.append(
        create_local_dataframe(
            spark, [("x", 7, 8)], "note string, month int, id bigint"
        )
    )
    assert collect_tuples(table.read().filter("id = 8")) == [(8, 7, "x")]


def test_upsert_moves_row_between_partitions_without_rewriting_other_files(
    spark, monthly
):
    old_partition_files = [
        Path(urlparse(uri).path) for uri in monthly.read(partitions=[1]).inputFiles()
    ]
    other_partition_files = set(monthly.read(partitions=[2, 3, None]).inputFiles())
    monthly.upsert(
        create_local_dataframe(spark, [(1, 3, "moved")], TABLE_SCHEMA), ["id"]
    )
    assert monthly.read(partitions=[1]).isEmpty()
    assert other_partition_files < set(monthly.read().inputFiles())
    unused_folders = monthly.unused_folders(keep_versions=1)
    assert [
        path for folder in unused_folders for path in Path(folder).rglob("*.parquet")
    ] == old_partition_files
    assert collect_tuples(monthly.read_with_partition().filter("part = 3"), "note") == [
        ("c",),
        ("e",),
        ("moved",),
    ]


def test_merge_keeps_existing_row_when_it_ranks_first(spark, monthly):
    batch_df = create_local_dataframe(
        spark, [(1, 9, "z"), (3, 9, "a"), (7, 9, "new")], TABLE_SCHEMA
    )
    monthly.merge(
        batch_df, ["id"], lambda df: first_per_key(df, ["id"], [desc("note")])
    )
    assert collect_tuples(monthly.read().filter("id IN (1, 3, 7)")) == [
        (1, 9, "z"),
        (3, 3, "c"),
        (7, 9, "new"),
    ]
    assert monthly.read().count() == len(INITIAL_ROWS) + 1


def test_concurrent_writer_cannot_overwrite_committed_version(spark, table):
    def commit_concurrent_write(_written_df):
        table.replace(create_local_dataframe(spark, [(5, 5, "first")], TABLE_SCHEMA))

    with pytest.raises(FileExistsError):
        table.replace(
            create_local_dataframe(spark, [(6, 6, "second")], TABLE_SCHEMA),
            audit=commit_concurrent_write,
        )
    assert collect_tuples(table.read()) == [(5, 5, "first")]


def test_unpublished_table_cannot_be_read(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_quality_gate_publishes_only_valid_candidates(spark, tmp_path):
    spec = TableSpec("towns", "town_key", "town_key string, name string")
    candidates = {
        "keyless": create_local_dataframe(spark, [("Aven",)], "name string"),
        "sound": create_local_dataframe(
            spark, [("Aven", "1"), ("Corr", "2")], "name string, town_key string"
        ),
        "bad_keys": create_local_dataframe(
            spark, [(key, "Aven") for key in ["1", "1", "1", "2", None, None]], spec.ddl
        ),
        "wrong_type": create_local_dataframe(
            spark, [(1, "Aven")], "town_key int, name string"
        ),
    }
    towns = Table(spark, str(tmp_path))
    assert collect_tuples(try_publish_candidates(towns, spec, candidates)) == [
        (1, "keyless", 1, 1, 0, False, False, 0),
        (2, "sound", 2, 0, 0, True, True, 2),
        (3, "bad_keys", 6, 2, 1, True, False, 2),
        (4, "wrong_type", 1, 0, 0, False, False, 2),
    ]
    assert collect_tuples(towns.read()) == [("1", "Aven"), ("2", "Corr")]


def test_rejected_sales_batch_does_not_block_later_batches(spark, tmp_path):
    sales_df = create_local_dataframe(
        spark, [(1, 2.5)], "transaction_id bigint, amount double"
    )
    batches = {
        "first": sales_df,
        "widened": sales_df.withColumn("coupon", lit("x")),
        "again": sales_df,
    }
    assert collect_tuples(
        try_append_sales_batches(Table(spark, str(tmp_path)), batches)
    ) == [
        (1, "first", True, None, None, 1, 2.5),
        (2, "widened", False, "added", "coupon", 1, 2.5),
        (3, "again", True, None, None, 2, 5),
    ]


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_files = materialize(spark.range(3), "numbers").inputFiles()
    assert materialized_files and all(
        shared_dir.removeprefix("file:") in path for path in materialized_files
    )
