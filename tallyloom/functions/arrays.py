"""Operations on matrices that are stored with one array per row."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, to_column
from tallyloom.functions.numbers import bucketize, ratio


def bucketize_array(
    values: ColumnLike, edges: Sequence[float], labels: Sequence
) -> Column:
    """Map each array element to its bucket label, preserving order."""
    return F.transform(to_column(values), lambda value: bucketize(value, edges, labels))


def at_least_n(
    values: ColumnLike, condition: Callable[[Column], Column], n: int
) -> Column:
    """Return whether at least ``n`` elements satisfy the condition."""
    return F.array_size(F.filter(to_column(values), condition)) >= n


def row_proportions(values: ColumnLike) -> Column:
    """Divide each element by the sum of its array. The sum ignores nulls, and a zero sum produces nulls."""
    return F.aggregate(
        to_column(values),
        F.lit(0.0),
        lambda acc, value: acc + F.coalesce(value, F.lit(0.0)),
        lambda total: F.transform(to_column(values), lambda value: ratio(value, total)),
    )


def interpolate(start: ColumnLike, end: ColumnLike, fraction: ColumnLike) -> Column:
    """Linearly interpolate between the ``start`` and ``end`` vectors by ``fraction``."""
    return F.zip_with(
        to_column(start), to_column(end), lambda a, b: a + to_column(fraction) * (b - a)
    )
