"""Deterministic, size-bounded sampling for model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, pmod, when, xxhash64

_HASH_RANGE = 1 << 52


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of up to `max_rows` rows with the smallest hashes of `key_col`.

    A pre-filter keeps about twice that many rows. Without it, every task would send its own top `max_rows`
    rows to the task that applies the final limit.
    """
    key_hash = pmod(xxhash64(lit("sample"), key_col), lit(_HASH_RANGE))
    fraction = min(1.0, 2 * (max_rows + 10) / max(df.count(), 1))
    return (
        df.filter(key_hash < fraction * _HASH_RANGE)
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )


def sample_short_texts(
    df: DataFrame, key_col: str, text_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return `key_col` and `text_col` for the `bounded_sample` rows whose text is at most `max_bytes` long.

    Longer texts are nulled before the shuffle, so the final task holds at most `max_rows * max_bytes` bytes of text.
    """
    masked = df.select(
        key_col,
        when(octet_length(text_col) <= max_bytes, col(text_col)).alias(text_col),
    )
    return bounded_sample(masked, key_col, max_rows).filter(col(text_col).isNotNull())
