"""Helpers for running this package's Python code inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.storage.files import create_file_atomically, qualify_path
from salesmart.storage.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "salesmart-tasks.zip"
_SHIP_PACKAGE_LOCK = Lock()
# Rows converted between Arrow and Python at a time, so a full batch of long texts is never held in memory twice.
_ROW_BATCH_SIZE = 256
# Fixed size added to each row's text length, so empty texts also count towards the batch limit.
_ROW_OVERHEAD = 64


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this package to the executors and apply `transform` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(transform, schema)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a generator of tuples, using Arrow batches for both input and output."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = transform(_batches_to_tuples(batches))
        while batch := list(islice(output_rows, _ROW_BATCH_SIZE)):
            columns = zip(zip(*batch, strict=True), arrow_schema.types, strict=True)
            yield pa.record_batch(
                [pa.array(values, dtype) for values, dtype in columns],
                schema=arrow_schema,
            )

    return map_batches(df, process_partition, schema)


def take_text_batch(rows: Iterator[tuple], size: int) -> Iterator[tuple]:
    """Yield `(id, text)` rows until their total size reaches `size`, including the row that reaches the limit."""
    for row in rows:
        yield row
        size -= len(row[1]) + _ROW_OVERHEAD
        if size <= 0:
            return


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            path = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE_NAME}"
            create_file_atomically(spark, path, _zip_sources())
            sc.addPyFile(qualify_path(spark, path))


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def _batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROW_BATCH_SIZE).columns
                ),
                strict=True,
            )
