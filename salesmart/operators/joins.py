"""Skew-tolerant joins, and unions by column name."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from salesmart.operators.hot_keys import SALT, salt_hot_keys, is_skew_join_enabled

SMALL_TABLE_BYTES = 8 * 1024 * 1024


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df` on `keys` and an optional extra `condition`. Null keys never match.

    The lookup table is broadcast if its measured size is small. Otherwise both sides are shuffled, and hot keys
    in `df` are split across tasks: by adaptive query execution (AQE) where available, otherwise by salting.
    """
    require_same_key_types(df, lookup_df, keys)
    if is_skew_join_enabled(df.sparkSession) or df.isStreaming:
        return _join_with_key_hash(df, lookup_df, keys, how, condition)
    if is_small(lookup_df):
        return _join_with_key_hash(df, broadcast(lookup_df), keys, how, condition)
    return _join_with_key_hash(
        *salt_hot_keys(df, lookup_df, keys), [*keys, SALT], how, condition
    ).drop(SALT)


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other_df`. Tolerates skew on either side."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key doesn't exist in `other_df`, including rows with a null key column."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_anti")


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table (channels, cities, agents) if it is within the size threshold.

    A table that exceeds the threshold is returned without a hint and is joined like any other table.
    """
    return broadcast(lookup_df) if is_small(lookup_df) else lookup_df


def is_small(df: DataFrame) -> bool:
    """Check the optimizer's size estimate, derived from file sizes, against the threshold. Doesn't trigger a job."""
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= SMALL_TABLE_BYTES
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _join_with_key_hash(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    """Join on the keys and on their hash.

    AQE only splits a skewed join if no upstream or downstream aggregation or window shares its shuffle, and
    the lookup table has usually just been grouped by the join key. Adding the hash gives the join its own
    shuffle, and a numeric sort key instead of long strings.
    """
    key_aliases = {key: f"_member_{key}" for key in keys}
    left_keys, right_keys = (
        [f"`{name}`" for name in names] for names in (keys, key_aliases.values())
    )
    hash_predicate = (
        f"xxhash64({', '.join(left_keys)}) = xxhash64({', '.join(right_keys)})"
    )
    key_predicates = [
        f"{left} = {right}" for left, right in zip(left_keys, right_keys, strict=True)
    ]
    keys_match = expr(" AND ".join([hash_predicate, *key_predicates]))
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        keys_match if condition is None else keys_match & condition,
        how,
    )
    return joined_df.drop(*key_aliases.values())


def require_same_key_types(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> None:
    """Raise if join key types differ: equal numbers of different types hash differently and silently fail to match."""
    for key in keys:
        left_type, right_type = (
            side_df.schema[key].dataType.simpleString() for side_df in (df, lookup_df)
        )
        if left_type != right_type:
            raise TypeError(
                f"Key {key} is {left_type} in the rows but {right_type} in the members"
            )
