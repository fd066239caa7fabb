"""Helpers for referencing columns by name and handling missing values."""

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def quote_identifier(name: str) -> str:
    """Quote an identifier so it can contain spaces, dots, brackets or backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_column(value: ColumnLike) -> Column:
    """Convert an exact column name to a Column. Column expressions are returned unchanged."""
    return F.col(quote_identifier(value)) if isinstance(value, str) else value


def columns(values: Iterable[ColumnLike]) -> list[Column]:
    """Apply :func:`to_column` to each of ``values``."""
    return [to_column(value) for value in values]


def alias_columns(expressions: Mapping[str, ColumnLike]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [to_column(value).alias(name) for name, value in expressions.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def row_sum(values: Iterable[ColumnLike]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(add, columns(values))


def is_finite(value: ColumnLike) -> Column:
    """Return false for NaN and infinity, and null for null input. Supports Parquet predicate pushdown."""
    return (to_column(value) > -math.inf) & (to_column(value) < math.inf)


def nan_as_null(value: ColumnLike) -> Column:
    """Replace NaN with null, since Spark treats NaN as a number rather than a missing value."""
    return F.when(~F.isnan(to_column(value)), to_column(value))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
