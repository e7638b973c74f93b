"""Export results as plain Parquet directories that external tools can read by path."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from salesmart.storage import files
from salesmart.storage.scratch import new_scratch_path
from salesmart.storage.table import Partitioning


def export(
    df: DataFrame,
    output_dir: str | None,
    name: str,
    partitioning: Partitioning | None = None,
) -> DataFrame:
    """Overwrite `<output_dir>/<name>` with `df` and return a DataFrame that reads the written files.

    Data is written to a staging directory and then renamed, so a failed write leaves the previous export
    intact. The previous export is archived in `<output_dir>/_previous` rather than deleted.
    """
    spark = df.sparkSession
    base_dir = output_dir or new_scratch_path(spark, "exports")
    run_id = f"{name}-{uuid4().hex[:16]}"
    target_dir = f"{base_dir}/{name}"
    staging_dir = f"{base_dir}/_drafts/{run_id}"
    (
        partitioning.cluster(df).write.partitionBy(partitioning.name)
        if partitioning
        else df.write
    ).parquet(staging_dir)
    if files.exists(spark, target_dir):
        files.rename(spark, target_dir, f"{base_dir}/_previous/{run_id}")
    files.rename(spark, staging_dir, target_dir)
    return spark.read.schema(df.schema).parquet(target_dir).select(*df.columns)
