"""Parse, validate and aggregate source values. Invalid values become null instead of raising an error."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, try_divide, when

from salesmart.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,3)"
MONEY_TOTAL_TYPE = "decimal(38,3)"

_MONEY_UPPER_BOUND = 1e15
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if invalid. A plain cast accepts many more formats."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def valid_qty_or_null(qty: ColumnOrName) -> Column:
    """Return the quantity, or null if it overflows 32 bits. Such values are barcodes scanned into the wrong field."""
    return as_column(qty).try_cast("int")


def valid_number_or_null(number: ColumnOrName) -> Column:
    """Return the amount, price or rate, or null if it is NaN or out of range for the money type."""
    number = as_column(number)
    return when(F.abs(number) < _MONEY_UPPER_BOUND, number)


def to_money(number: ColumnOrName) -> Column:
    """Cast a valid number to a three-place decimal so that sums are exact. Rounds half away from zero."""
    return valid_number_or_null(number).cast(MONEY_TYPE)


def money_or_zero(total: ColumnOrName) -> Column:
    """Cast a monetary total to the decimal type used by all reports, replacing null with 0."""
    return coalesce(total, lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_money(amount: ColumnOrName) -> Column:
    """Sum monetary amounts exactly, returning 0 if all are null."""
    return money_or_zero(F.sum(amount))


def count_or_zero(count: ColumnOrName) -> Column:
    """Cast a count to long, replacing null with 0."""
    return coalesce(count, lit(0)).cast("long")


def sum_counts(count: ColumnOrName) -> Column:
    """Sum integer counts, returning 0 if all are null."""
    return count_or_zero(F.sum(count))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is null or 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if there are none."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
