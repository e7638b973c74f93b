"""Write-audit-publish: data becomes visible to readers only after passing schema and primary key checks."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from salesmart.functions.values import to_money, sum_counts, sum_money
from salesmart.operators.packed_keys import aggregate_by_keys
from salesmart.plans.core_tables import TableSpec
from salesmart.storage.drift import SchemaDriftError, require_columns
from salesmart.storage.scratch import create_local_dataframe
from salesmart.storage.table import Table

_CANDIDATE_LOG_SCHEMA = """attempt int, candidate string, row_count bigint, null_keys bigint, repeated_keys bigint,
    schema_ok boolean, published boolean, rows_visible bigint"""
_BATCH_LOG_SCHEMA = """attempt int, variant string, accepted boolean, problem string, column_name string,
    rows_stored bigint, revenue decimal(38,3)"""


class KeyAudit(NamedTuple):
    """Counts of total rows, rows with a null key, and distinct keys that have duplicates."""

    row_count: int
    null_keys: int
    repeated_keys: int


class PrimaryKeyError(ValueError):
    """Raised when a candidate has null or duplicate primary keys."""

    def __init__(self, spec: TableSpec, audit: KeyAudit):
        super().__init__(
            f"{spec.name}.{spec.key}: {audit.null_keys} null and {audit.repeated_keys} repeated keys"
        )
        self.audit = audit


def audit_primary_key(df: DataFrame, key: str) -> KeyAudit:
    """Count rows, null keys and duplicate keys in a single scan of the key column."""
    is_null = col(key).isNull()
    key_counts_df = aggregate_by_keys(df, [key], count("*").alias("count"))
    totals_df = key_counts_df.agg(
        sum_counts("count"),
        sum_counts(when(is_null, col("count"))),
        count_if(~is_null & (col("count") > 1)),
    )
    return KeyAudit(*totals_df.collect()[0])


def validate_and_publish(
    table: Table, spec: TableSpec, candidate_df: DataFrame
) -> KeyAudit:
    """Overwrite the table and return its key audit. If validation fails, raise and keep the previous version.

    The schema is validated before any job runs (`SchemaDriftError`). The primary key is validated on the
    written files (`PrimaryKeyError`), so readers get exactly the data that was audited.
    """
    require_columns(spec.schema, candidate_df.schema, spec.name)

    def validate_primary_key(written_df: DataFrame) -> KeyAudit:
        audit = audit_primary_key(written_df, spec.key)
        if audit.null_keys or audit.repeated_keys:
            raise PrimaryKeyError(spec, audit)
        return audit

    return table.replace(candidate_df.select(*spec.columns), audit=validate_primary_key)


def try_publish_candidates(
    table: Table, spec: TableSpec, candidates: Mapping[str, DataFrame]
) -> DataFrame:
    """Try to publish each candidate in order. Return a log of each audit and the row count visible afterwards."""
    table.create(spec.schema)
    log_entries = []
    for attempt, (name, candidate_df) in enumerate(candidates.items(), start=1):
        try:
            audit, schema_ok, published = (
                validate_and_publish(table, spec, candidate_df),
                True,
                True,
            )
        except PrimaryKeyError as exc:
            audit, schema_ok, published = exc.audit, True, False
        except SchemaDriftError:
            keyed_df = (
                candidate_df
                if spec.key in candidate_df.columns
                else candidate_df.withColumn(spec.key, lit(None))
            )
            audit, schema_ok, published = (
                audit_primary_key(keyed_df, spec.key),
                False,
                False,
            )
        log_entries.append(
            (attempt, name, *audit, schema_ok, published, table.read().count())
        )
    return create_local_dataframe(table.spark, log_entries, _CANDIDATE_LOG_SCHEMA)


def try_append_sales_batches(
    table: Table, batches: Mapping[str, DataFrame]
) -> DataFrame:
    """Append each named batch that matches the table's schema. A rejected batch doesn't block the others.

    Returns a log with each attempt's first mismatched column and, as control totals, the table's row count and revenue.
    """
    log_entries = []
    for attempt, (name, batch) in enumerate(batches.items(), start=1):
        try:
            table.append(batch)
            outcome = (True, None, None)
        except SchemaDriftError as exc:
            outcome = (False, exc.drifts[0].problem, exc.drifts[0].column)
        control_totals = (
            table.read().agg(count("*"), sum_money(to_money("amount"))).collect()[0]
        )
        log_entries.append((attempt, name, *outcome, *control_totals))
    return create_local_dataframe(table.spark, log_entries, _BATCH_LOG_SCHEMA)
