"""Operators to pivot, unpivot, explode and union DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, to_column, columns, alias_columns
from tallyloom.operators.cleaning import normalize_columns
from tallyloom.runtime import materialize, shuffle_partitions, slice_count

# Maximum number of distinct values that can become columns. Exceeding it raises an error rather than truncating.
MAX_TABLE_WIDTH = 10_000
# repeat_rows distributes the copies of a row across tasks in batches of this size.
COPIES_PER_BATCH = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def group_in_key_slices(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, which must treat keys independently, splitting a large input into slices by key hash.

    This costs one scan per slice but reduces memory per task. Unlike repartitioning before the aggregation, it
    preserves map-side combining of duplicate rows.
    """
    num_slices = slice_count(df)
    hashable_keys = [key for key in keys if "map<" not in dict(df.dtypes)[key]]
    if num_slices == 1 or not hashable_keys:
        return aggregate(df)
    slice_id = F.pmod(F.xxhash64(*columns(hashable_keys)), F.lit(num_slices))
    num_partitions = shuffle_partitions(df.sparkSession)
    # Coalesce to hide that the slices are co-partitioned; otherwise the union would give each task part of every slice.
    return union_all(
        aggregate(df.filter(slice_id == i)).coalesce(num_partitions)
        for i in range(num_slices)
    )


def union_labelled(dfs: Mapping[object, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, prepending a ``label`` column that identifies each row's source."""
    return union_all(df.select(F.lit(key).alias(label), "*") for key, df in dfs.items())


def union_harmonized(
    dfs: Mapping[object, DataFrame], renames: Mapping[str, str], label: str
) -> DataFrame:
    """Normalize inconsistent column names across exports, then union them with a source label."""
    return union_labelled(
        {key: normalize_columns(df, renames) for key, df in dfs.items()}, label
    )


def stack(
    df: DataFrame,
    keep: Sequence[ColumnLike],
    label: str,
    variants: Mapping[object, Mapping[str, ColumnLike]],
) -> DataFrame:
    """Explode each row into one row per variant, so that several reports share one scan and one shuffle.

    All variants must define the same columns. The ``label`` column holds the variant's key.
    """
    structs = [
        F.struct(F.lit(key).alias(label), *alias_columns(exprs))
        for key, exprs in variants.items()
    ]
    return df.select(*columns(keep), F.inline(F.array(*structs)))


def melt(
    df: DataFrame,
    keep: Sequence[ColumnLike],
    values: Sequence[str] | Mapping[str, ColumnLike],
    label: str = "measure",
    value: str = "value",
) -> DataFrame:
    """Unpivot columns or named expressions into ``(label, value)`` rows."""
    value_cols = (
        alias_columns(values) if isinstance(values, Mapping) else columns(values)
    )
    return df.unpivot(columns(keep), value_cols, label, value)


def pivot_wide(
    df: DataFrame,
    index: Sequence[str],
    key: str,
    value: str,
    headers: Mapping[object, str],
) -> DataFrame:
    """Pivot the listed levels of ``key`` to columns. Expects one row per index and level; missing cells are null."""
    pivot_exprs = {
        header: F.max(F.when(to_column(key).eqNullSafe(level), to_column(value)))
        for level, header in headers.items()
    }
    return df.groupBy(*columns(index)).agg(*alias_columns(pivot_exprs))


def transpose(df: DataFrame, index: str, rows: Sequence[str], label: str) -> DataFrame:
    """Transpose a DataFrame: the listed values of ``index`` become columns, and the other columns become rows."""
    long_df = melt(
        df, [index], [name for name in df.columns if name != index], label, "_cell"
    )
    return pivot_wide(long_df, [label], index, "_cell", {name: name for name in rows})


def distinct_levels_array(df: DataFrame, name: str) -> Column:
    """A scalar subquery for the sorted distinct values of a column, which fails if there are too many to tabulate."""
    levels = df.select(to_column(name)).distinct().limit(MAX_TABLE_WIDTH + 1)
    cardinality_error = F.raise_error(
        f"{name} has more than {MAX_TABLE_WIDTH} levels, too many to tabulate."
    )
    sorted_levels = F.when(F.count("*") > MAX_TABLE_WIDTH, cardinality_error).otherwise(
        F.array_sort(F.collect_list(to_column(name)))
    )
    return levels.agg(sorted_levels).scalar()


def fill_grid(
    counts: DataFrame, index: Sequence[str], key: str, value: str, levels: Column
) -> DataFrame:
    """Densify ``counts`` to one row per index value and element of the ``levels`` array, filling gaps with 0."""
    count_map = F.map_from_entries(
        F.collect_list(F.struct(to_column(key), to_column(value)))
    )
    grouped = (
        counts.groupBy(*columns(index))
        .agg(count_map.alias("_cells"))
        .filter(F.size("_cells") > 0)
    )
    grid = grouped.withColumn("_levels", levels).withColumn(key, F.explode("_levels"))
    cell_value = F.coalesce(F.try_element_at("_cells", to_column(key)), F.lit(0))
    return grid.select(*columns([*index, key]), cell_value.alias(value))


def cell_counts(
    df: DataFrame, first: str, second: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows`` for each observed combination of two columns' non-null levels and materialize the result."""
    non_null_df = df.filter(
        to_column(first).isNotNull() & to_column(second).isNotNull()
    )
    return materialize(
        non_null_df.groupBy(*columns([*by, first, second])).agg(
            F.count("*").alias("rows")
        )
    )


def with_empty_cells(cells: DataFrame) -> DataFrame:
    """Zero-fill combinations missing from :func:`cell_counts`. Only the second column must have low cardinality."""
    *index, second, count_col = cells.columns
    return fill_grid(
        cells, index, second, count_col, distinct_levels_array(cells, second)
    )


def crosstab(
    df: DataFrame, first: str, second: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows`` for every combination of two columns' non-null levels, including zero counts."""
    return with_empty_cells(cell_counts(df, first, second, by))


def expand_date_range(
    df: DataFrame, start: ColumnLike, end: ColumnLike, name: str
) -> DataFrame:
    """Explode an inclusive date range into one row per day. Rows with an empty range or a null bound are dropped."""
    start, end = to_column(start), to_column(end)
    return df.withColumn(name, F.explode(F.when(start <= end, F.sequence(start, end))))


def repeat_rows(df: DataFrame, count_col: str, number: str | None = None) -> DataFrame:
    """Replicate each row by its positive ``count_col`` value and drop that column. Large counts are split across tasks.

    ``number`` optionally names a column for the 1-based index of each copy.
    """
    batches = df.withColumn(
        "_from",
        F.explode(F.sequence(F.lit(1), to_column(count_col), F.lit(COPIES_PER_BATCH))),
    )
    copy_indices = F.sequence(
        "_from", F.least(to_column(count_col), F.col("_from") + (COPIES_PER_BATCH - 1))
    )
    repartitioned = batches.repartition(
        shuffle_partitions(df.sparkSession), *columns(batches.columns)
    )
    return repartitioned.withColumn(number or "_copy", F.explode(copy_indices)).drop(
        count_col, "_from", "_copy"
    )
