"""Schema drift detection. Column order and nullability are ignored."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import StructType


class SchemaDrift(NamedTuple):
    """A single schema difference. `problem` is 'missing', 'type' or 'added'. Nested columns use dot notation."""

    problem: str
    column: str
    expected_type: str | None
    actual_type: str | None


class SchemaDriftError(ValueError):
    """Raised when data does not match the expected schema."""

    def __init__(self, dataset_label: str, drifts: list[SchemaDrift]):
        details = "; ".join(
            f"{drift.column} is {drift.actual_type or 'absent'}, expected {drift.expected_type or 'absent'}"
            for drift in drifts
        )
        super().__init__(f"{dataset_label}: {details}")
        self.drifts = drifts


def leaf_types(schema: StructType, prefix: str = "") -> dict[str, str]:
    """Map column names to type names, flattening structs into dotted field paths."""
    types = {}
    for field in schema:
        if isinstance(field.dataType, StructType):
            types |= leaf_types(field.dataType, f"{prefix}{field.name}.")
        else:
            types[prefix + field.name] = field.dataType.simpleString()
    return types


def find_drift(expected: StructType, actual: StructType) -> list[SchemaDrift]:
    """Return all missing columns, type mismatches and unexpected columns."""
    expected_types = leaf_types(expected)
    actual_types = leaf_types(actual)
    drifts = []
    for column in expected_types | actual_types:
        if expected_types.get(column) != actual_types.get(column):
            problem = (
                "missing"
                if column not in actual_types
                else "type" if column in expected_types else "added"
            )
            drifts.append(
                SchemaDrift(
                    problem,
                    column,
                    expected_types.get(column),
                    actual_types.get(column),
                )
            )
    return drifts


def require_columns(
    expected: StructType, actual: StructType, dataset_label: str
) -> None:
    """Raise `SchemaDriftError` unless column names and types match. No data is read."""
    drifts = find_drift(expected, actual)
    if drifts:
        raise SchemaDriftError(dataset_label, drifts)
