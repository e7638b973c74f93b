"""Running totals and lags over ordered data too large for one window partition.

Rows are range-partitioned into slices of roughly equal size. Each slice is processed independently, and one
summary row per slice carries state across partition boundaries. There are at most
`spark.sql.shuffle.partitions` slices, so the summaries can be collected and broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    desc,
    get,
    lag,
    spark_partition_id,
    struct,
)

from salesmart.functions.columns import ColumnOrName
from salesmart.operators.versions import top_per_key
from salesmart.storage.scratch import materialize, create_local_dataframe

# Finding each partition's last rows sorts a task's entire input, which takes about 30 times its size on disk.
_ROWS_PER_FILE = 125_000


class RunningTotals(NamedTuple):
    rows: DataFrame
    grand_totals: dict[str, Any]


def compute_running_totals(
    df: DataFrame, order: Sequence[ColumnOrName], measures: Mapping[str, Column]
) -> RunningTotals:
    """Add a running total, including the current row, for each of `measures`, and also return the grand totals.

    `order` must be unique per row, and the measures must not be null. Summing a literal 1 ranks the rows.
    """
    partitioned_df = _assign_range_partitions(df, order)
    subtotals_df = partitioned_df.groupBy("_slice").agg(
        *[F.sum(value).alias(name) for name, value in measures.items()]
    )
    totals = dict.fromkeys(measures, 0)
    offsets = []
    for subtotals in sorted(subtotals_df.collect()):
        offsets.append((subtotals["_slice"], *totals.values()))
        totals = {name: totals[name] + subtotals[name] for name in measures}

    window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = partitioned_df.join(
        broadcast(
            create_local_dataframe(df.sparkSession, offsets, subtotals_df.schema)
        ),
        "_slice",
    )
    cumulative_df = joined_df.withColumns(
        {
            name: col(name) + F.sum(value).over(window)
            for name, value in measures.items()
        }
    )
    return RunningTotals(cumulative_df.drop("_slice"), totals)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    output_column: str,
) -> DataFrame:
    """Add `output_column` with the value of `column` in the key's previous row. A skew-tolerant `lag`."""
    return with_lag_array(df, keys, order, column, output_column, 1).withColumn(
        output_column, get(output_column, 0)
    )


def with_lag_array(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    output_column: str,
    num_lags: int,
) -> DataFrame:
    """Add `output_column`, an array of up to `num_lags` previous values of `column` for the key, nearest first.

    `order` must be unique within a key. A hot key spans multiple partitions, with `num_lags` rows carried over each time.
    """
    key = struct(*keys)
    current_row = struct(key.alias("key"), col(column).alias("value"))
    partitioned_df = _assign_range_partitions(
        df, [*keys, *order], _ROWS_PER_FILE
    ).withColumn("_row", current_row)
    sort_keys_df = partitioned_df.select(
        "_slice", "_row", struct(*keys, *order).alias("_place")
    )
    tails_df = top_per_key(sort_keys_df, ["_slice"], [desc("_place")], num_lags).select(
        "_slice", "rank", "_row"
    )
    carryover, partition_carryovers = [], []
    for partition_id, tail_rows in groupby(
        sorted(tails_df.collect()), key=itemgetter("_slice")
    ):
        partition_carryovers.append((partition_id, carryover))
        carryover = [*(tail_row["_row"] for tail_row in tail_rows), *carryover][
            :num_lags
        ]
    schema = partitioned_df.selectExpr(
        "_slice", "array(_row) AS _before"
    ).schema.toNullable()
    carryover_df = create_local_dataframe(df.sparkSession, partition_carryovers, schema)

    window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    local_lags = array_compact(
        array(*[lag("_row", offset + 1).over(window) for offset in range(num_lags)])
    )
    carryover_lags = F.filter("_before", lambda row: row["key"] == key)
    lag_values = F.slice(concat(local_lags, carryover_lags), 1, num_lags)["value"]
    return partitioned_df.join(broadcast(carryover_df), "_slice").select(
        *df.columns, lag_values.alias(output_column)
    )


def _assign_range_partitions(
    df: DataFrame, order: Sequence[ColumnOrName], rows_per_file: int | None = None
) -> DataFrame:
    """Add the range partition id as `_slice`. The result is materialized because sampled bounds are nondeterministic."""
    partitioned_df = df.repartitionByRange(*order).withColumn(
        "_slice", spark_partition_id()
    )
    return materialize(partitioned_df, "slices", rows_per_file)
