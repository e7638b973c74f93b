"""Id range pruning, to avoid comparing a batch against a table's full history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

# Above this many ranges, the filter would cost more than it saves, so all rows are scanned.
_MAX_RANGES = 100


def build_batch_range_filter(
    batch_df: DataFrame, id_column: str, *group_columns: str
) -> Column:
    """Build a filter that keeps at least the stored rows whose id is in the batch. All columns must be integers.

    It matches the batch's min-to-max id range for each id sequence, identified by `group_columns`. When ids
    increase over time, as transaction ids do, only recent rows are shuffled, and the scan skips old files using
    their statistics. Otherwise the filter is still correct but saves nothing.
    """
    return build_range_filter(
        collect_id_ranges(batch_df, id_column, *group_columns),
        id_column,
        *group_columns,
    )


def collect_id_ranges(
    batch_df: DataFrame, id_column: str, *group_columns: str
) -> list[tuple[int, ...]]:
    """Collect the min and max id of each group. This is the first step of `build_batch_range_filter`."""
    non_null_df = batch_df.dropna(subset=[id_column, *group_columns])
    return (
        non_null_df.groupBy(*group_columns)
        .agg(F.min(id_column), F.max(id_column))
        .dropna()
        .take(_MAX_RANGES + 1)
    )


def build_range_filter(
    ranges: list[tuple[int, ...]], id_column: str, *group_columns: str
) -> Column:
    """Build a filter from collected id ranges. The stored table's column names may differ from the batch's."""
    if len(ranges) > _MAX_RANGES:
        return lit(True)
    predicates = []
    for *group_values, min_id, max_id in ranges:
        group_predicates = [
            f"{name} = {value}"
            for name, value in zip(group_columns, group_values, strict=True)
        ]
        predicates.append(
            " AND ".join(
                [
                    *group_predicates,
                    f"{id_column} >= {min_id}",
                    f"{id_column} <= {max_id}",
                ]
            )
        )
    return expr(" OR ".join(predicates) or "false")
