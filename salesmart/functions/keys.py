"""Hashed surrogate keys that any job can compute from natural keys without a dimension lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit, md5

from salesmart.functions.columns import ColumnOrName, as_column

# Null placeholder and field separator used in the hash input. Changing either invalidates stored keys.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
FIELD_SEPARATOR = "-"

# Column that preserves a raw row's customer key after its PII is erased.
ERASED_KEY = "erased_customer_key"


def surrogate_key(*fields: ColumnOrName) -> Column:
    """Return the lowercase hex MD5 of the fields cast to strings. Nulls and empty strings hash differently."""
    string_fields = [
        coalesce(as_column(field).cast("string"), lit(NULL_PLACEHOLDER))
        for field in fields
    ]
    return md5(concat_ws(FIELD_SEPARATOR, *string_fields))


def customer_key(df: DataFrame, agent: ColumnOrName, buyer: ColumnOrName) -> Column:
    """Return the customer key preserved during PII erasure, if any, otherwise the hash of agent and buyer."""
    computed_key = surrogate_key(agent, buyer)
    return (
        coalesce(ERASED_KEY, computed_key) if ERASED_KEY in df.columns else computed_key
    )
