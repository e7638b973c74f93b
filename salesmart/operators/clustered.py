"""A lookup join whose shuffle also clusters the output for a partitioned write.

Rows shuffled by join key must be shuffled again by table partition, or every task writes a file to every partition.
Here, table partitions are grouped into small bands. Each band gets a replica of the lookup table and its own tasks,
across which its keys are hashed. Rows are shuffled only once, and each task writes only to its band's partitions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from salesmart.operators.hot_keys import SALT, salt_hot_keys, get_shuffle_partitions
from salesmart.operators.joins import is_small, lookup_join, require_same_key_types
from salesmart.storage.scratch import create_local_dataframe

ROWS_PER_TASK = 500_000

# A band accepts no more partitions once it has this many rows per lookup row.
_ROWS_PER_MEMBER = 4
# Partitions below this fraction of the average size share one band, so only a few tasks write them.
_RARE_PARTITION_RATIO = 0.1
# Limits for using bands: replicated lookup rows per input row, and output file count relative to a write without bands.
_MOST_COPIES = 0.5
_MAX_FILES = 4


class _Band(NamedTuple):
    parts: list[int | None]
    first_task: int
    tasks: int


def clustered_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], partition_col: Column
) -> DataFrame:
    """Run a left `lookup_join` and cluster the output by `partition_col`, the integer table partition value.

    Unless the lookup table is small, this first counts its rows and the input rows per partition. If bands would cost
    more than they save, it falls back to a regular join followed by a rebalance on the partition value.
    """
    bands = (
        [] if is_small(lookup_df) else _plan_bands(df, partition_col, lookup_df.count())
    )
    if not bands:
        return (
            lookup_join(df, lookup_df, keys)
            .withColumn("_part", partition_col)
            .hint("rebalance", "_part")
            .drop("_part")
        )

    require_same_key_types(df, lookup_df, keys)
    task_ranges = [
        (value, band.first_task, band.tasks) for band in bands for value in band.parts
    ]
    task_ranges = create_local_dataframe(
        df.sparkSession, task_ranges, "_part bigint, _first_task int, _tasks int"
    )
    all_bands = array(
        *[struct(lit(band.first_task), lit(band.tasks)) for band in bands]
    )
    df, lookup_df = salt_hot_keys(df, lookup_df, keys)
    df = df.join(
        broadcast(task_ranges), partition_col.eqNullSafe(col("_part")), "left"
    ).drop("_part")
    lookup_df = lookup_df.select("*", inline(all_bands).alias("_first_task", "_tasks"))
    # Use at least two shuffle partitions; the join would reshuffle a single one.
    num_tasks = max(sum(band.tasks for band in bands), 2)

    def repartition_by_task(side_df: DataFrame) -> DataFrame:
        task_id = (
            col("_first_task") + pmod(xxhash64(*keys, SALT), col("_tasks"))
        ).cast("int")
        partitioned_df = side_df.withColumn("_task", task_id).repartitionById(
            num_tasks, "_task"
        )
        # The hash sorts faster than a string key. Add it after the shuffle because it doesn't compress.
        return partitioned_df.withColumn("_hash", xxhash64(*keys)).drop(
            "_first_task", "_tasks"
        )

    joined_df = repartition_by_task(df).join(
        repartition_by_task(lookup_df).hint("merge"),
        ["_hash", *keys, SALT, "_task"],
        "left",
    )
    return joined_df.drop("_hash", SALT, "_task")


def _plan_bands(df: DataFrame, partition_col: Column, lookup_count: int) -> list[_Band]:
    """Return the bands, or an empty list if they cost too much. Collects one row count per table partition."""
    counts = dict(df.groupBy(partition_col).count().collect())
    total_rows = sum(counts.values())
    rows_per_task = max(
        ROWS_PER_TASK, total_rows / get_shuffle_partitions(df.sparkSession)
    )
    bands, num_tasks = [], 0
    for partitions in _group_partitions(counts, _ROWS_PER_MEMBER * lookup_count):
        bands.append(
            _Band(
                partitions,
                num_tasks,
                math.ceil(sum(counts[value] for value in partitions) / rows_per_task),
            )
        )
        num_tasks += bands[-1].tasks
    num_files = sum(band.tasks * len(band.parts) for band in bands)
    within_limits = len(
        bands
    ) * lookup_count <= _MOST_COPIES * total_rows and num_files <= _MAX_FILES * (
        num_tasks + len(counts)
    )
    return bands if within_limits else []


def _group_partitions(
    counts: Mapping[int | None, int], rows_per_band: int
) -> list[list[int | None]]:
    groups = []
    small_partitions = []
    remaining_capacity = 0
    total_rows = sum(counts.values())
    for value in sorted(counts, key=counts.get, reverse=True):
        if counts[value] < _RARE_PARTITION_RATIO * total_rows / len(counts):
            small_partitions.append(value)
        elif remaining_capacity > 0:
            groups[-1].append(value)
            remaining_capacity -= counts[value]
        else:
            groups.append([value])
            remaining_capacity = rows_per_band - counts[value]
    return [*groups, small_partitions] if small_partitions else groups
