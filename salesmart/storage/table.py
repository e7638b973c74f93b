"""Versioned Parquet tables with atomic commits.

Overwriting a directory while reading it loses data, and dynamic partition overwrite is neither atomic
nor able to empty a partition. Each change is therefore written to a new directory and then committed
through a small manifest file that lists the table's data directories:

    <table>/data/write=<id>[/<partition>=<value>]/*.parquet
    <table>/versions/<number>.json

Partial writes are not referenced by any manifest and are never read. This module never deletes data,
so readers get snapshot isolation. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.types import LongType, StringType, StructType

from salesmart.operators.copies import collapse_hot_key_duplicates, expand_duplicates
from salesmart.operators.joins import is_small, semi_join, lookup_join, anti_join
from salesmart.operators.sieve import BloomFilter
from salesmart.storage import files
from salesmart.storage.drift import require_columns
from salesmart.storage.scratch import (
    COMPRESSION,
    materialize,
    create_local_dataframe,
    new_scratch_path,
)

Finding = TypeVar("Finding")

_WRITE = "write"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# If an upsert retains at most this fraction of rows, finding them is cheaper than finding the replaced rows.
FEW_ROWS = 0.25


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: a column name and the SQL expression that derives its integer value from each row."""

    name: str
    expression: str

    def folder(self, value: int | None) -> str:
        return f"{self.name}={_NULL_PARTITION if value is None else value}"

    def add_column(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.name, expr(self.expression))

    def values_in(self, df: DataFrame) -> list[int | None]:
        """Collect the distinct partition values in `df`, one per directory that writing it would create."""
        return [
            value for (value,) in df.selectExpr(self.expression).distinct().collect()
        ]

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files while still splitting large partitions across tasks."""
        return self.add_column(df).hint("rebalance", self.name)

    def gather(self, df: DataFrame) -> DataFrame:
        """Apply `cluster` and expand collapsed duplicates so `df` can be written with already clustered rows."""
        return expand_duplicates(self.cluster(df)).drop(self.name)


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. `notes` holds job progress metadata, committed atomically with the data."""

    number: int
    schema: StructType
    folders: list[str]
    notes: dict


_UNPUBLISHED = TableVersion(0, StructType(), [], {})


class Table:
    """A versioned table that supports overwrite, append, upsert and merge.

    Writes merge `notes` into the previous version's metadata. For partitioned tables, rows are first shuffled
    by partition unless the caller marks them as already `clustered`. `search_where` is a predicate that speeds
    up key lookups; it must hold for every existing row whose key is in the batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.data_folder = f"{self.path}/data"
        self.partitioning = partitioning
        self._newest_seen = 0

    def exists(self) -> bool:
        return self._has_version(1)

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the latest by default. Version 0 represents an unpublished table."""
        number = self._newest_number() if number is None else number
        if number == 0:
            return _UNPUBLISHED
        manifest = json.loads(files.read_text(self.spark, self._version_file(number)))
        return TableVersion(
            number,
            StructType.fromJson(manifest["schema"]),
            manifest["folders"],
            manifest["notes"],
        )

    def read(
        self, version: int | None = None, partitions: Iterable[int | None] | None = None
    ) -> DataFrame:
        """Read a snapshot, optionally limited to the given partitions. Later writes don't affect the result."""
        snapshot = self._published(version)
        return self._scan(
            snapshot.schema,
            (
                snapshot.folders
                if partitions is None
                else self._folders_in(snapshot, partitions)
            ),
        )

    def read_with_partition(self) -> DataFrame:
        """Read the table with its partition column, so that filtering on it enables partition pruning."""
        return self._scan_with_folders(self._published()).drop(_WRITE)

    def create(self, schema: StructType, notes: Mapping | None = None) -> None:
        """Create an empty table with the given schema if the table doesn't exist."""
        if not self.exists():
            self._publish(_UNPUBLISHED, schema, [], notes=notes)

    def replace(
        self,
        df: DataFrame,
        audit: Callable[[DataFrame], Finding] | None = None,
        notes: Mapping | None = None,
        clustered: bool = False,
    ) -> Finding | None:
        """Overwrite the table with `df` using write-audit-publish.

        `audit` runs on the written data before it is visible to readers. If it raises, the previous version
        stays current; otherwise its result is returned.
        """
        base = self.version()
        written_dirs = self._write(df, clustered)
        audit_result = audit(self._scan(df.schema, written_dirs)) if audit else None
        self._publish(base, df.schema, written_dirs, dropped=base.folders, notes=notes)
        return audit_result

    def append(self, batch_df: DataFrame, notes: Mapping | None = None) -> None:
        """Append a batch that matches the table schema. The first batch creates the table.

        An empty batch adds no data directory, and commits a version to an existing table only if `notes` is given.
        """
        base = self.version()
        schema = self._schema_for(base, batch_df)
        written_dirs = self._write(batch_df)
        if (
            written_dirs
            and not self.partitioning
            and self._scan(schema, written_dirs).isEmpty()
        ):
            written_dirs = []
        if written_dirs or notes or base.number == 0:
            self._publish(base, schema, written_dirs, notes=notes)

    def replace_partitions(
        self, partitions: Iterable[int], df: DataFrame, notes: Mapping | None = None
    ) -> None:
        """Overwrite the given partitions with `df`. Files in other partitions are not opened."""
        base = self.version()
        schema = self._schema_for(base, df)
        self._publish(
            base,
            schema,
            self._write(df),
            dropped=self._folders_in(base, partitions),
            notes=notes,
        )

    def upsert(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        search_where: Column | None = None,
        notes: Mapping | None = None,
        clustered: bool = False,
        restates: Sequence[str] = (),
    ) -> None:
        """Delete existing rows whose key is in the batch, then insert the whole batch.

        Duplicate keys in the batch are preserved, and keys containing nulls never match. The batch is evaluated
        once. Only directories with replaced rows are rewritten, even if a row moves to another partition.

        If the batch is likely to replace most existing keys, set `restates` to its ID columns: either the keys or
        the columns they are hashed from. If it does replace most keys, the few retained rows are all rewritten too.
        """
        base = self.version()
        schema = self._schema_for(base, batch_df)
        written_dirs = self._write(batch_df, clustered)
        affected_dirs = []
        if written_dirs and base.folders:
            incoming_df = self._scan(schema, written_dirs)
            affected_dirs = base.folders
            retained_df = (
                self._left_out(base, incoming_df, keys, restates) if restates else None
            )
            if retained_df is None:
                affected_dirs, retained_df = self._survivors(
                    base, incoming_df, keys, search_where
                )
            if affected_dirs:
                written_dirs += self._write(retained_df, clustered=True)
        self._publish(base, schema, written_dirs, dropped=affected_dirs, notes=notes)

    def merge(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        combine_fn: Callable[[DataFrame], DataFrame],
        search_where: Column | None = None,
        combined: bool = False,
    ) -> None:
        """Merge a batch into a table with unique keys, combining incoming and existing rows.

        `combine_fn` must reduce its input to one row per key. It receives the batch plus the rows of all
        directories containing a batch key. If the batch is already `combined` to one row per key, the input
        can be limited to rows whose key may exist on both sides.
        """
        base = self.version()
        schema = self._schema_for(base, batch_df)
        if base.folders:
            batch_df = materialize(batch_df, "batch")
        bloom_filter = None
        if (
            combined
            and base.folders
            and not is_small(
                existing_keys_df := self._stored_keys(base, keys, search_where)
            )
        ):
            bloom_filter = BloomFilter.of_shared_keys(existing_keys_df, batch_df, keys)
        has_null_key = expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
        batch_candidates_df, inserts_df = (
            bloom_filter.split(batch_df, also=has_null_key)
            if bloom_filter
            else (batch_df, None)
        )
        affected_dirs = self._folders_holding(
            base, batch_candidates_df, keys, search_where
        )
        existing_df = self._scan(schema, affected_dirs)
        existing_candidates_df, unchanged_df = (
            bloom_filter.split(existing_df, also=has_null_key)
            if bloom_filter
            else (existing_df, None)
        )
        merged_df = (
            batch_candidates_df
            if combined and not affected_dirs
            else combine_fn(existing_candidates_df.unionByName(batch_candidates_df))
        )
        require_columns(schema, merged_df.schema, f"Merged rows for {self.path}")
        output_df = (
            unchanged_df.unionByName(self._gather(merged_df.unionByName(inserts_df)))
            if bloom_filter
            else self._gather(merged_df)
        )
        self._publish(
            base, schema, self._write(output_df, clustered=True), dropped=affected_dirs
        )

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List data directories not referenced by the latest versions, for a retention job to run between loads."""
        if keep_versions < 1:
            raise ValueError("The newest version is always needed")
        latest = self._newest_number()
        retained_versions = range(max(latest - keep_versions, 0) + 1, latest + 1)
        referenced_dirs = {
            directory
            for number in retained_versions
            for directory in self.version(number).folders
        }
        write_dirs = files.list_names(self.spark, self.data_folder)
        all_dirs = [
            directory
            for write_dir in write_dirs
            for directory in self._folders_of(write_dir) or [write_dir]
        ]
        return [
            self._data_path(directory)
            for directory in all_dirs
            if directory not in referenced_dirs
        ]

    def _newest_number(self) -> int:
        """Find the latest version by exponential search. Version numbers are contiguous, so no listing is needed."""
        latest, step = self._newest_seen, 1
        while self._has_version(latest + step):
            latest, step = latest + step, step * 2
        while step := step // 2:
            if self._has_version(latest + step):
                latest += step
        self._newest_seen = latest
        return latest

    def _has_version(self, number: int) -> bool:
        return files.exists(self.spark, self._version_file(number))

    def _folders_in(
        self, snapshot: TableVersion, partitions: Iterable[int | None]
    ) -> list[str]:
        partition_dirs = {self.partitioning.folder(value) for value in partitions}
        return [
            directory
            for directory in snapshot.folders
            if directory.split("/")[-1] in partition_dirs
        ]

    def _published(self, number: int | None = None) -> TableVersion:
        snapshot = self.version(number)
        if snapshot.number == 0:
            raise FileNotFoundError(f"No table is published at {self.path}")
        return snapshot

    def _schema_for(self, base: TableVersion, batch_df: DataFrame) -> StructType:
        if base.number == 0:
            return batch_df.schema
        require_columns(base.schema, batch_df.schema, f"Batch for {self.path}")
        return base.schema

    def _write(self, df: DataFrame, clustered: bool = False) -> list[str]:
        write_dir = f"{_WRITE}={uuid4().hex[:16]}"
        if self.partitioning:
            partitioned_df = (
                self.partitioning.add_column(df)
                if clustered
                else self.partitioning.cluster(df)
            )
            writer = expand_duplicates(partitioned_df).write.partitionBy(
                self.partitioning.name
            )
        else:
            writer = expand_duplicates(df).write
        writer.parquet(self._data_path(write_dir), compression=COMPRESSION)
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.partitioning:
            return [write_dir]
        names = files.list_names(self.spark, self._data_path(write_dir))
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{self.partitioning.name}=")
        ]

    def _gather(self, df: DataFrame) -> DataFrame:
        return (
            self.partitioning.gather(df) if self.partitioning else expand_duplicates(df)
        )

    def _left_out(
        self,
        base: TableVersion,
        batch_df: DataFrame,
        keys: Sequence[str],
        id_cols: Sequence[str],
    ) -> DataFrame | None:
        """Return existing rows whose key is not in the batch, clustered, or None if they exceed the `FEW_ROWS` fraction.

        Each side shuffles its ID columns once. IDs are compared null-safely, as they are within a hash key.
        """
        existing_df = self._scan(base.schema, base.folders)
        existing_count = existing_df.count()
        if batch_df.count() < (1 - FEW_ROWS) * existing_count:
            return None
        batch_ids_df = batch_df.dropna(subset=list(keys)).select(
            *id_cols, lit(True).alias("_arrived")
        )
        all_ids_df = (
            batch_ids_df.union(existing_df.select(*id_cols, lit(False)))
            .groupBy(*id_cols)
            .agg(F.max("_arrived").alias("_arrived"))
        )
        retained_ids_df = materialize(
            all_ids_df.filter(~col("_arrived")).select(struct(*id_cols).alias("_ids")),
            "left-out-ids",
        )
        if retained_ids_df.count() > FEW_ROWS * existing_count:
            return None
        candidates_df = BloomFilter.of_keys(retained_ids_df, ["_ids"]).catch(
            existing_df.withColumn("_ids", struct(*id_cols))
        )
        candidates_df = collapse_hot_key_duplicates(
            materialize(candidates_df, "left-out-rows"), id_cols
        )
        return self._gather(
            lookup_join(candidates_df, retained_ids_df, ["_ids"], "left_semi").drop(
                "_ids"
            )
        )

    def _survivors(
        self,
        base: TableVersion,
        batch_df: DataFrame,
        keys: Sequence[str],
        condition: Column | None,
    ) -> tuple[list[str], DataFrame]:
        """Return the directories containing a batch key, and their unmatched rows, clustered by partition.

        Few full rows are shuffled, whether the batch replaces a small part of a large table or nearly all of it.
        Rows ruled out by a Bloom filter of the shared keys skip the shuffle. The remaining candidates are joined
        on their key columns alone, and full rows are fetched only for the false positives.
        """
        existing_keys_df = self._stored_keys(base, keys, condition)
        if is_small(existing_keys_df):
            affected_dirs = self._folders_holding(base, batch_df, keys, condition)
            existing_df = collapse_hot_key_duplicates(
                self._scan(base.schema, affected_dirs), keys
            )
            return affected_dirs, self._gather(anti_join(existing_df, batch_df, keys))

        bloom_filter = BloomFilter.of_shared_keys(existing_keys_df, batch_df, keys)
        batch_keys_df = (
            bloom_filter.catch(batch_df.select(*keys))
            .distinct()
            .withColumn("_replaced", lit(True))
        )
        joined_keys_df = lookup_join(
            bloom_filter.catch(collapse_hot_key_duplicates(existing_keys_df, keys)),
            batch_keys_df,
            keys,
        )
        is_retained = col("_replaced").isNull()
        joined_keys_df = materialize(
            joined_keys_df.withColumns(
                {key: when(is_retained, col(key)) for key in keys}
            ),
            "spared-keys",
        )
        affected_dirs = self._folders_named_in(joined_keys_df.filter(~is_retained))
        retained_keys_df = joined_keys_df.filter(is_retained)
        candidates_df, unmatched_df = bloom_filter.split(
            self._scan(base.schema, affected_dirs), among=condition
        )
        false_positives_df = semi_join(
            collapse_hot_key_duplicates(
                BloomFilter.of_keys(retained_keys_df, keys).catch(candidates_df), keys
            ),
            retained_keys_df,
            keys,
        )
        return affected_dirs, unmatched_df.unionByName(self._gather(false_positives_df))

    def _folders_holding(
        self,
        base: TableVersion,
        batch_df: DataFrame,
        keys: Sequence[str],
        condition: Column | None,
    ) -> list[str]:
        """Return the directories containing a batch key, scanning only the key columns."""
        if not base.folders:
            return []
        existing_keys_df = collapse_hot_key_duplicates(
            self._stored_keys(base, keys, condition), keys
        )
        return self._folders_named_in(semi_join(existing_keys_df, batch_df, keys))

    def _stored_keys(
        self, base: TableVersion, keys: Sequence[str], condition: Column | None
    ) -> DataFrame:
        existing_df = self._scan_with_folders(base)
        return (
            existing_df if condition is None else existing_df.filter(condition)
        ).select(*keys, *self._levels())

    def _folders_named_in(self, existing_keys_df: DataFrame) -> list[str]:
        """Collect the distinct directories of these rows. The result is bounded by the snapshot's directory count."""
        return [
            "/".join(
                [
                    f"{_WRITE}={write_id}",
                    *(self.partitioning.folder(value) for value in partition_values),
                ]
            )
            for write_id, *partition_values in existing_keys_df.select(*self._levels())
            .distinct()
            .collect()
        ]

    def _levels(self) -> list[str]:
        return [_WRITE, self.partitioning.name] if self.partitioning else [_WRITE]

    def _scan(
        self, schema: StructType, directories: Sequence[str], **options: str
    ) -> DataFrame:
        if not directories:
            return create_local_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*map(self._data_path, directories))
        )

    def _scan_with_folders(self, snapshot: TableVersion) -> DataFrame:
        schema = StructType(list(snapshot.schema)).add(_WRITE, StringType())
        if self.partitioning:
            schema.add(self.partitioning.name, LongType())
        return self._scan(schema, snapshot.folders, basePath=self.data_folder)

    def _publish(
        self,
        base: TableVersion,
        schema: StructType,
        written_dirs: Sequence[str],
        dropped: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> None:
        manifest = {
            "schema": schema.toNullable().jsonValue(),
            "folders": sorted({*base.folders, *written_dirs} - set(dropped)),
            "notes": {**base.notes, **(notes or {})},
        }
        files.create_text(
            self.spark, self._version_file(base.number + 1), json.dumps(manifest)
        )

    def _data_path(self, directory: str) -> str:
        return f"{self.data_folder}/{directory}"

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"


def open_output_table(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    partitioning: Partitioning | None = None,
) -> Table:
    """Return the table `name` under `output_dir`, or at a new scratch path if no directory is given."""
    return Table(
        spark,
        f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name),
        partitioning,
    )


def open_partitioned_table(
    spark: SparkSession, path: str, schema: StructType, partition_expr: str, size: int
) -> Table:
    """Open or create a table partitioned by the SQL `partition_expr`, where `{size}` is a number of buckets or IDs.

    An existing table keeps the size it was created with, because its partition layout depends on it.
    """
    size = Table(spark, path).version().notes.get("part_size", size)
    table = Table(spark, path, Partitioning("part", partition_expr.format(size=size)))
    table.create(schema, notes={"part_size": size})
    return table


def publish(
    df: DataFrame,
    output_dir: str | None,
    name: str,
    partitioning: Partitioning | None = None,
) -> DataFrame:
    """Overwrite a job's output table with `df` and return the published data."""
    table = open_output_table(df.sparkSession, output_dir, name, partitioning)
    table.replace(df)
    return table.read()
