"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterable, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Hex keys make up most of the stored data. Zstd halves their size, while the default Snappy doesn't compress them.
COMPRESSION = "zstd"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory. Paths are grouped by application so they can expire together."""
    shared_dir = _get_shared_folder(spark).rstrip("/")
    app_id = spark.sparkContext.applicationId
    return f"{shared_dir}/salesmart-{app_id}/{purpose}-{uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str, rows_per_file: int | None = None
) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage and giving the planner accurate size statistics.

    Each task reads a bounded number of files, so `rows_per_file` caps rows per task regardless of compression ratio.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    writer = (
        rows.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else rows.write
    )
    writer.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a run log, as a local relation of known size that needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
    return sc.getCheckpointDir()
