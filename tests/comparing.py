"""Helpers for collecting and comparing results, plus naive reference implementations."""

from __future__ import annotations

import hashlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.sources.feeds import FEED_COLUMNS
from salesmart.sql_text import expand_includes, load_statement


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(feed_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the feeds in `feed_dir` and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in FEED_COLUMNS:
            path = Path(feed_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(expand_includes(sql)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert multiset equality, ignoring row and column order. Floats are compared to 12 significant digits."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    columns = sorted(actual.column_names)
    assert columns == sorted(
        expected.column_names
    ), f"{columns} are not {sorted(expected.column_names)}"
    actual_counts, expected_counts = (
        Counter(zip(*[_normalize_column(table[name]) for name in columns], strict=True))
        for table in (actual, expected)
    )
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"In {columns}: {unexpected.total()} surplus rows such as {list(unexpected)[:2]}, "
        f"{missing.total()} missing such as {list(missing)[:2]}"
    )


def assert_matches_sql(
    actual: DataFrame | pa.Table, feed_dir: str, statement_name: str
) -> None:
    """Assert that `actual` matches the result of running the named SQL statement on the feeds."""
    assert_same_rows(actual, run_sql(feed_dir, load_statement(statement_name)))


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def edit_distance(source: str, target: str) -> int:
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current_row = [i]
        for j, target_char in enumerate(target):
            current_row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


def linked_groups(node_links: list[tuple]) -> list[set]:
    """Return the connected components of nodes that share a link, given (node, link) pairs. Null links never match."""
    component_by_node = {node: {node} for node, _ in node_links}
    first_node_by_link = {}
    for node, link in node_links:
        if link is not None:
            merged = (
                component_by_node[node]
                | component_by_node[first_node_by_link.setdefault(link, node)]
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return [
        component
        for node, component in component_by_node.items()
        if node == min(component)
    ]


def _normalize_column(column: pa.ChunkedArray) -> list:
    """Return comparable values: rounded floats, epoch timestamps and date strings (Python dates end at year 9999)."""
    if pa.types.is_floating(column.type):
        return [
            None if value is None else f"{value + 0.0:.12g}"
            for value in column.to_pylist()
        ]
    if pa.types.is_date(column.type):
        return column.cast(pa.string()).to_pylist()
    return (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
    ).to_pylist()
