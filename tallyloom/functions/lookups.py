"""Exact-match value lookups using dictionaries small enough to inline in the query plan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, to_column


def map_strict(key: ColumnLike, mapping: Mapping) -> Column:
    """Look up the key in the mapping, returning null for unmapped keys."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*[F.lit(item) for pair in mapping.items() for item in pair]),
        to_column(key),
    )


def recode(value: ColumnLike, mapping: Mapping) -> Column:
    """Replace values using the mapping, leaving unmapped values unchanged."""
    return F.when(
        to_column(value).isin(list(mapping)), map_strict(value, mapping)
    ).otherwise(to_column(value))


def ordinal_encode(value: ColumnLike, levels: Sequence) -> Column:
    """Return the zero-based index of the value in ``levels``, or null for unknown values."""
    return map_strict(value, {level: code for code, level in enumerate(levels)}).cast(
        "int"
    )
