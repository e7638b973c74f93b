"""Column expression helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    transform,
    when,
)

from salesmart.functions.columns import ColumnOrName, as_column


def text_or_empty(column: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(as_column(column).cast("string")), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    A temporary column isn't enough: the optimiser may inline it into a lambda, which evaluates it once per element.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but block predicate pushdown, which would evaluate `value` again."""
    return df.withColumn(name, explode(array(value)))


def index_range(count: Column) -> Column:
    """Return the array [0, ..., `count` - 1]. It is empty if `count` <= 0, where `sequence` would count down."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
