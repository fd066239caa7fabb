"""Selecting, repairing and removing rows and columns. NaN counts as a missing value throughout."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyloom.functions.columns import (
    ColumnLike,
    all_of,
    to_column,
    columns,
    nan_as_null,
)
from tallyloom.functions.text import clean_whitespace
from tallyloom.operators.joins import skew_join
from tallyloom.operators.ranking import Order, top_k_per_group

TypeCategory = Literal["text", "number", "time", "other"]

_TYPE_CATEGORIES = {
    "text": StringType,
    "number": NumericType,
    "time": (DateType, TimestampType, TimestampNTZType),
}


def get_type_category(data_type: DataType) -> TypeCategory:
    """Whether a type holds text, numbers, dates and times, or something else."""
    return next(
        (
            kind
            for kind, types in _TYPE_CATEGORIES.items()
            if isinstance(data_type, types)
        ),
        "other",
    )


def get_columns_by_category(df: DataFrame, kind: TypeCategory) -> list[str]:
    """The names of the columns of one kind, in table order."""
    return [
        field.name for field in df.schema if get_type_category(field.dataType) == kind
    ]


def _get_float_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]


def normalize_columns(
    df: DataFrame, mapping: Mapping[str, str] | None = None, lower: bool = False
) -> DataFrame:
    """Rename headers and optionally lower-case them, refusing to give two columns the same name."""
    names = [(mapping or {}).get(name, name) for name in df.columns]
    clashing = sorted(
        name
        for name, uses in Counter(name.lower() for name in names).items()
        if uses > 1
    )
    if clashing:
        raise ValueError(f"Several columns would be called {', '.join(clashing)}.")
    return df.toDF(*[name.lower() if lower else name for name in names])


def cast_columns(
    df: DataFrame, types: Mapping[str, DataType | str], strict: bool = True
) -> DataFrame:
    """Change column types. A value that does not fit is an error, or becomes null without ``strict``."""
    return df.withColumns(
        {
            name: to_column(name).cast(to) if strict else to_column(name).try_cast(to)
            for name, to in types.items()
        }
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Make NaN null in every floating-point column."""
    return df.withColumns({name: nan_as_null(name) for name in _get_float_columns(df)})


def clean_text_columns(df: DataFrame) -> DataFrame:
    """Remove stray white space from every text column."""
    return df.withColumns(
        {name: clean_whitespace(name) for name in get_columns_by_category(df, "text")}
    )


def is_complete(df: DataFrame) -> Column:
    """Whether a row of ``df`` has neither a null nor a NaN. Unlike ``dropna``, a filter on it reaches the scan."""
    return all_of(
        [to_column(name).isNotNull() for name in df.columns]
        + [~F.isnan(to_column(n)) for n in _get_float_columns(df)]
    )


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop the rows that lack a value in any column, or in any of ``subset``."""
    return df.filter(is_complete(df if subset is None else df.select(*columns(subset))))


def filter_range(
    df: DataFrame,
    bounds: Mapping[str, tuple],
    closed: Literal["both", "left", "right", "neither"] = "both",
) -> DataFrame:
    """Keep the rows whose columns all lie within their ``(low, high)`` limits. A limit of None is no limit."""
    for name, (low, high) in bounds.items():
        if low is not None:
            df = df.filter(
                to_column(name) >= low
                if closed in ("both", "left")
                else to_column(name) > low
            )
        if high is not None:
            df = df.filter(
                to_column(name) <= high
                if closed in ("both", "right")
                else to_column(name) < high
            )
    return drop_missing(df, list(bounds))


def filter_by_aggregate(
    df: DataFrame,
    value: str,
    compare: Callable[[Column, Column], Column],
    aggregate: Callable[[Column], Column],
) -> DataFrame:
    """Keep the rows whose value compares well with an aggregate of its column, as in ``operator.ge, F.avg``."""
    return df.filter(
        compare(to_column(value), df.agg(aggregate(to_column(value))).scalar())
    )


def update_where(
    df: DataFrame, rules: Sequence[tuple[Column, str, object]]
) -> DataFrame:
    """Apply ``(condition, column, new value)`` rules in order; each sees what the earlier ones wrote."""
    for condition, name, value in rules:
        df = df.withColumn(name, F.when(condition, value).otherwise(to_column(name)))
    return df


def fill_nulls_from(df: DataFrame, fallbacks: Mapping[str, ColumnLike]) -> DataFrame:
    """Fill each column's nulls from another column or expression; later fallbacks see earlier fills."""
    for name, fallback in fallbacks.items():
        df = df.withColumn(name, F.coalesce(to_column(name), to_column(fallback)))
    return df


def merge_rare_levels(
    df: DataFrame, name: str, min_share: float, other: str, fit_on: DataFrame
) -> DataFrame:
    """Replace by ``other`` every level that less than ``min_share`` of the rows of ``fit_on`` have. Nulls stay."""
    counts = fit_on.groupBy(to_column(name)).agg(F.count("*").alias("_rows"))
    common = counts.filter(
        F.col("_rows") >= counts.agg(F.sum("_rows")).scalar() * min_share
    )
    # At most 1 / min_share levels can be that common.
    levels = [row[0] for row in common.filter(to_column(name).isNotNull()).collect()]
    return update_where(
        df, [(to_column(name).isNotNull() & ~to_column(name).isin(levels), name, other)]
    )


def recode_from_table(df: DataFrame, name: str, lookup: DataFrame) -> DataFrame:
    """Replace values by a lookup table of any size, with one ``(old, new)`` row per value; others stay."""
    joined = skew_join(df, lookup.toDF(name, "_new"), [name], "left")
    return joined.withColumn(name, F.coalesce("_new", to_column(name))).select(
        *columns(df.columns)
    )


def quarantine(df: DataFrame, accept: Column) -> tuple[DataFrame, DataFrame]:
    """Split a table into accepted and rejected rows. A null condition rejects, so no row is lost."""
    return df.filter(accept), df.filter(~accept.eqNullSafe(True))


def deduplicate(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Keep the first row of each key by ``order``."""
    return top_k_per_group(df, keys, order, 1, "_copy").drop("_copy")
