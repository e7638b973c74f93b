"""Per-file schema validation for Parquet feeds. A plain read would silently fill missing columns with nulls."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import islice
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, count
from pyspark.sql.types import StructType

from salesmart.concurrency import run_concurrently
from salesmart.storage.drift import SchemaDriftError, find_drift, leaf_types

_FOOTER_BATCH_SIZE = 16


def check_footers(
    spark: SparkSession, expected_schema: StructType, paths: Sequence[str]
) -> None:
    """Raise `SchemaDriftError` if an expected column is missing from all files or has the wrong type in any.

    Footer schemas are merged on the executors without reading rows. Files are checked individually only
    if the merge fails.
    """
    try:
        merged_schema = spark.read.option("mergeSchema", True).parquet(*paths).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        _check_footers_individually(
            expected_schema,
            spark.read.format("binaryFile")
            .load(list(paths))
            .select("_metadata.file_path"),
        )
    else:
        _require_declared_columns(expected_schema, merged_schema, paths[0])


def check_each_file(
    spark: SparkSession,
    expected_schema: StructType,
    paths: Sequence[str],
    condition: Column | str = "true",
) -> None:
    """Raise `SchemaDriftError` if any file with rows matching `condition` is missing a column.

    Call this after `check_footers`. A single scan counts non-null values per file and column. Only files
    with an all-null column are reopened to check whether the column is actually missing.
    """
    df = spark.read.schema(expected_schema).parquet(*paths)
    if len(df._jdf.inputFiles()) > 1:
        non_null_counts = [
            count(".".join(f"`{part}`" for part in name.split(".")))
            for name in leaf_types(expected_schema)
        ]
        file_counts_df = (
            df.filter(condition)
            .groupBy("_metadata.file_path")
            .agg(array_min(array(*non_null_counts)).alias("fewest"))
        )
        _check_footers_individually(
            expected_schema, file_counts_df.filter("fewest = 0")
        )


def _check_footers_individually(
    expected_schema: StructType, files_df: DataFrame
) -> None:
    spark = files_df.sparkSession

    def check_footer(path: str) -> None:
        _require_declared_columns(
            expected_schema, spark.read.parquet(path).schema, path
        )

    # Safe to collect: this is at most the file listing, which the driver already holds to plan the scan.
    paths = (unquote(row["file_path"]) for row in files_df.collect())
    while path_batch := list(islice(paths, _FOOTER_BATCH_SIZE)):
        run_concurrently(spark, [partial(check_footer, path) for path in path_batch])


def _require_declared_columns(
    expected_schema: StructType, actual_schema: StructType, path: str
) -> None:
    """Raise on missing columns or type mismatches. Extra columns are ignored and `timestamp_ntz` is treated as UTC."""
    drifts = [
        drift
        for drift in find_drift(expected_schema, actual_schema)
        if drift.problem != "added"
        and (drift.expected_type, drift.actual_type) != ("timestamp", "timestamp_ntz")
    ]
    if drifts:
        raise SchemaDriftError(f"Feed {path}", drifts)
