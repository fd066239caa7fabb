"""Numeric parsing and safe arithmetic that returns null for undefined results."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, to_column
from tallyloom.functions.text import WHITESPACE_PATTERN

# An optional minus sign, ASCII digits and an optional fractional part. Leading and trailing spaces are allowed.
_DECIMAL_PATTERN = r"\A *-?[0-9]+(?:\.[0-9]+)? *\z"


def parse_decimal(text: ColumnLike, as_type: str = "double") -> Column:
    """Parse a decimal string such as ``' -12.5'``. Exponents, commas, and blank or non-numeric text return null."""
    return F.when(
        to_column(text).rlike(_DECIMAL_PATTERN), to_column(text).try_cast(as_type)
    )


def coerce_int(text: ColumnLike, default: int = 0) -> Column:
    """Parse a plain decimal string and truncate it towards zero, returning ``default`` for invalid input."""
    integer_part = F.substring_index(to_column(text), ".", 1).try_cast("bigint")
    return F.coalesce(
        F.when(to_column(text).rlike(_DECIMAL_PATTERN), integer_part), F.lit(default)
    )


def parse_money(text: ColumnLike, symbol: str = "€", decimal_mark: str = ",") -> Column:
    """Parse an amount such as ``'1 234,50 €'``, ignoring the symbol and whitespace. Invalid input returns null."""
    stripped = F.regexp_replace(
        to_column(text), rf"\Q{symbol}\E|{WHITESPACE_PATTERN}", ""
    )
    return F.regexp_extract(
        F.replace(stripped, F.lit(decimal_mark), F.lit(".")), _DECIMAL_PATTERN, 0
    ).try_cast("double")


def ratio(part: ColumnLike, whole: ColumnLike) -> Column:
    """Return ``part / whole``, or null if ``whole`` is zero."""
    return F.try_divide(to_column(part), to_column(whole))


def percent(part: ColumnLike, whole: ColumnLike) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is zero."""
    return ratio(to_column(part) * 100.0, whole)


def percent_change(value: ColumnLike, baseline: ColumnLike) -> Column:
    """Return the percentage change from ``baseline`` to ``value``, or null if ``baseline`` is zero."""
    return percent(to_column(value) - to_column(baseline), baseline)


def total(value: ColumnLike, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by ``where``. Return 0 instead of null if there are no values."""
    return F.coalesce(
        F.sum(to_column(value) if where is None else F.when(where, to_column(value))),
        F.lit(0),
    )


def round_to(
    value: ColumnLike,
    digits: int = 0,
    mode: Literal["half_up", "half_even", "floor"] = "half_up",
) -> Column:
    """Round to ``digits`` decimal places using half-up (ties away from zero), half-even or floor rounding."""
    round_fn = {"half_up": F.round, "half_even": F.bround, "floor": F.floor}[mode]
    return round_fn(to_column(value), digits).cast("double")


def integer_divide(dividend: ColumnLike, divisor: int) -> Column:
    """Perform integer division, truncating towards zero. The result is exact for any bigint."""
    return F.call_function("div", to_column(dividend), F.lit(divisor))


def bucketize(
    value: ColumnLike,
    edges: Sequence[float],
    labels: Sequence,
    closed: Literal["left", "right"] = "left",
) -> Column:
    """Return the label of the bucket containing the value, or null for null and NaN.

    The ascending ``edges`` define contiguous buckets covering all numbers. ``closed`` selects the inclusive bound.
    """
    if len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError("Bands need ascending edges and one more label than edges.")
    value = to_column(value)
    bucket = F.when(value.isNull() | F.isnan(value), None)
    for edge, label in zip(edges, labels):
        bucket = bucket.when(value < edge if closed == "left" else value <= edge, label)
    return bucket.otherwise(labels[-1])
