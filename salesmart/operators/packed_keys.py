"""Aggregation with hex hash keys packed as binary, which halves their size. Hex digits don't compress in a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, lower, substr, unhex, when

_HASH_PATTERN = r"\A[0-9a-f]{32}\z"
_HASH_BYTES = 16
# Prefix for non-hash strings, which makes them longer than any packed hash.
_PADDING = bytes(_HASH_BYTES + 1)


def aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `df.groupBy(*keys).agg(*aggregates)` using packed keys. The aggregates must not reference the keys."""
    string_keys = [
        name for name, data_type in df.dtypes if name in keys and data_type == "string"
    ]
    aggregated_df = (
        df.withColumns({name: _pack_key(col(name)) for name in string_keys})
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return aggregated_df.withColumns(
        {name: _unpack_key(col(name)) for name in string_keys}
    )


def _pack_key(key: Column) -> Column:
    return when(key.rlike(_HASH_PATTERN), unhex(key)).otherwise(
        concat(lit(_PADDING), key.cast("binary"))
    )


def _unpack_key(packed_key: Column) -> Column:
    non_hash_key = substr(packed_key, lit(len(_PADDING) + 1)).cast("string")
    return when(length(packed_key) == _HASH_BYTES, lower(F.hex(packed_key))).otherwise(
        non_hash_key
    )
