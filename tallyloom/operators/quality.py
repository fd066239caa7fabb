"""Data profiling and quality checks for validating tables before downstream use."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import (
    any_of,
    to_column,
    columns,
    alias_columns,
    nan_as_null,
)
from tallyloom.functions.numbers import ratio, total
from tallyloom.functions.text import clean_whitespace, has_extra_whitespace
from tallyloom.operators.cleaning import (
    get_columns_by_category,
    is_complete,
    get_type_category,
    nan_to_null,
)
from tallyloom.operators.joins import (
    ROW_INDEX,
    Dimension,
    SkewedKeys,
    with_scalar_columns,
    enrich,
)
from tallyloom.operators.quantiles import fences, quantiles
from tallyloom.operators.reshape import (
    group_in_key_slices,
    melt,
    pivot_wide,
    union_all,
    union_labelled,
)
from tallyloom.runtime import slice_count

# Per-task HyperLogLog sketches are merged into this many groups before the final merge in a single task.
SKETCH_GROUPS = 256
COPIES, IS_TIDY = "_copies", "_is_tidy"


class DataQualityError(ValueError):
    """Raised when a data quality check fails, stopping the job before it publishes further output."""


def assert_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise :class:`DataQualityError` with an example row if ``violations_df`` is not empty."""
    example = violations_df.first()
    if example is not None:
        raise DataQualityError(f"{message}, for example {example.asDict()}")


def _aggregate_to_rows(
    df: DataFrame, metrics: Mapping[str, Sequence[Column]], label: str = "column_name"
) -> DataFrame:
    """Compute named lists of aggregates in one pass and return one row per list."""
    summary = df.agg(
        *[F.struct(*agg_exprs).alias(name) for name, agg_exprs in metrics.items()]
    )
    return melt(summary, [], list(metrics), label, "_figures").select(
        label, "_figures.*"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return the table's ``row_count`` and the ``missing_count`` (nulls and NaN) for each column."""
    row_count = F.count("*")
    metrics = {
        n: [
            row_count.alias("row_count"),
            (row_count - F.count(to_column(n))).alias("missing_count"),
        ]
        for n in df.columns
    }
    return _aggregate_to_rows(nan_to_null(df), metrics)


def whitespace_audit(df: DataFrame) -> DataFrame:
    """Count values with leading, trailing or repeated whitespace in each text column, as ``untidy_count``."""
    return _aggregate_to_rows(
        df,
        {
            n: [F.count_if(has_extra_whitespace(n)).alias("untidy_count")]
            for n in get_columns_by_category(df, "text")
        },
    )


def _pad_column_positions(df: DataFrame, value_counts: DataFrame) -> DataFrame:
    """Add a placeholder row per column ``position``, so that the columns of an empty table are still reported."""
    positions = df.sparkSession.range(len(df.columns), numPartitions=1)
    return union_all(
        [value_counts, positions.select(F.col("id").cast("int").alias("position"))]
    )


def _at_position(values: Sequence[str]) -> Column:
    return F.get(F.lit(list(values)), F.col("position"))


def profile(df: DataFrame) -> DataFrame:
    """Return each column's type category and exact row, missing, distinct and extra-whitespace counts.

    Columns of the same type are aggregated together, so each is read once and nothing is cast to string. Whitespace is
    then checked once per distinct value. A task holds the distinct values of all columns in its batch, so larger tables
    use fewer columns per batch.
    """
    types = [data_type for _, data_type in df.dtypes]
    num_slices = slice_count(df)

    def count_values(positions: list[int]) -> DataFrame:
        batch_df = nan_to_null(
            df.select(*columns(df.columns[position] for position in positions))
        )
        counts = (
            batch_df.select(F.posexplode(F.array(*columns(batch_df.columns))))
            .groupBy("pos", "col")
            .count()
        )
        needs_cleaning = (
            has_extra_whitespace("col")
            if types[positions[0]] == "string"
            else F.lit(False)
        )
        position = F.get(F.lit(positions), F.col("pos"))
        return counts.select(
            "count",
            *alias_columns(
                {
                    "position": position,
                    "has_value": F.isnotnull("col"),
                    "untidy": needs_cleaning,
                }
            ),
        )

    type_groups = [
        [position for position, dtype in enumerate(types) if dtype == group_type]
        for group_type in dict.fromkeys(types)
    ]
    value_counts = union_all(
        count_values(group[start::num_slices])
        for group in type_groups
        for start in range(min(num_slices, len(group)))
    )
    summary = (
        _pad_column_positions(df, value_counts)
        .groupBy("position")
        .agg(
            total("count").alias("row_count"),
            total("count", ~F.col("has_value")).alias("missing_count"),
            F.count_if("has_value").alias("distinct_count"),
            total("count", F.col("untidy")).alias("untidy_count"),
        )
    )
    type_category = _at_position(
        [get_type_category(field.dataType) for field in df.schema]
    )
    return summary.select(
        _at_position(df.columns).alias("column_name"),
        type_category.alias("column_kind"),
        "row_count",
        "missing_count",
        "distinct_count",
        F.when(type_category == "text", F.col("untidy_count")).alias("untidy_count"),
    )


def cardinality_estimate(df: DataFrame, precision: int = 15) -> DataFrame:
    """Return the exact ``value_count`` and a HyperLogLog ``distinct_estimate`` for each column.

    The sketch has ``2 ** precision`` registers, which gives a standard error of 0.6% by default. Each task shuffles
    only one sketch per column.
    """
    cols = dict(zip(df.columns, columns(df.columns)))
    hashes = nan_to_null(df).select(
        *alias_columns(
            {
                name: F.when(col.isNotNull(), F.xxhash64(col))
                for name, col in cols.items()
            }
        )
    )
    sketches = {
        name: F.struct(
            F.count(col).alias("values"),
            F.hll_sketch_agg(col, precision).alias("sketch"),
        )
        for name, col in cols.items()
    }
    partials_df = (
        hashes.withColumn("_group", F.spark_partition_id() % SKETCH_GROUPS)
        .groupBy("_group")
        .agg(*alias_columns(sketches))
    )

    def merge_partials(partial: Column) -> list[Column]:
        merged = F.hll_union_agg(partial["sketch"])
        # An unmerged sketch's estimate depends on row order; the self-union forces an estimate from the registers alone.
        estimate = F.hll_sketch_estimate(F.hll_union(merged, merged))
        return [
            total(partial["values"]).alias("value_count"),
            estimate.alias("distinct_estimate"),
        ]

    return _aggregate_to_rows(
        partials_df, {name: merge_partials(to_column(name)) for name in df.columns}
    )


def distinct_raw_and_normalized_rows(df: DataFrame) -> DataFrame:
    """Deduplicate raw and whitespace-normalized rows together, so that auditing and cleaning share one shuffle.

    ``COPIES`` counts a row's occurrences in ``df`` and is 0 for rows produced only by normalization. ``IS_TIDY`` flags
    the rows of the normalized table. NaN becomes null. Only rows changed by normalization are shuffled in two versions.
    """
    text_cols = get_columns_by_category(df, "text")
    rows = nan_to_null(df).withColumn(
        "_tidied",
        F.struct(*alias_columns({name: clean_whitespace(name) for name in text_cols})),
    )
    rows = rows.withColumn(
        "_unchanged", F.struct(*columns(text_cols)).eqNullSafe(F.col("_tidied"))
    )
    is_unchanged = F.col("_unchanged")
    is_normalized = F.col(IS_TIDY)
    versions = rows.withColumn(
        IS_TIDY,
        F.explode(F.when(is_unchanged, F.lit([True])).otherwise(F.lit([True, False]))),
    )
    text_exprs = {
        name: F.when(is_normalized, F.col("_tidied")[name]).otherwise(to_column(name))
        for name in text_cols
    }
    grouped = versions.withColumns(text_exprs).groupBy(*columns(df.columns))
    return grouped.agg(
        F.count_if(is_unchanged | ~is_normalized).alias(COPIES),
        F.max(is_normalized).alias(IS_TIDY),
    )


def duplicate_summary(df: DataFrame) -> DataFrame:
    """Return a single-row summary of duplicate and incomplete row counts. Nulls and NaN are treated as equal."""

    def count_occurrences(slice_df: DataFrame) -> DataFrame:
        return slice_df.groupBy(*columns(df.columns)).agg(F.count("*").alias(COPIES))

    return duplicate_summary_from_counts(
        group_in_key_slices(nan_to_null(df), df.columns, count_occurrences)
    )


def duplicate_summary_from_counts(counts_df: DataFrame) -> DataFrame:
    """Compute :func:`duplicate_summary` from distinct rows and their occurrence counts in ``COPIES``."""
    occurrences = F.col(COPIES)
    return counts_df.filter(occurrences > 0).agg(
        total(occurrences).alias("row_count"),
        total(occurrences - 1).alias("duplicate_rows"),
        F.count_if(occurrences > 1).alias("repeated_groups"),
        F.coalesce(F.max(occurrences), F.lit(0)).alias("max_copies"),
        total(occurrences, ~is_complete(counts_df)).alias("incomplete_rows"),
    )


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the table's ``row_count`` and the ``violations`` per rule. A rule's condition is true for invalid rows."""
    row_count = F.count("*").alias("row_count")
    metrics = {
        name: [row_count, F.count_if(is_violated).alias("violations")]
        for name, is_violated in rules.items()
    }
    return _aggregate_to_rows(df, metrics, "rule_name")


def list_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each invalid row once per violated rule, labelled with ``rule_name``."""
    violated_rules = F.array_compact(
        F.array(*[F.when(is_violated, name) for name, is_violated in rules.items()])
    )
    return df.filter(any_of(rules.values())).select(
        F.explode(violated_rules).alias("rule_name"), "*"
    )


def dependency_conflicts(
    df: DataFrame, keys: Sequence[str], dependent_cols: Sequence[str]
) -> DataFrame:
    """Return keys that violate a functional dependency by having multiple ``variants`` of the dependent columns."""
    variants = df.select(*columns([*keys, *dependent_cols])).distinct()
    return (
        variants.groupBy(*columns(keys))
        .agg(F.count("*").alias("variants"))
        .filter("variants > 1")
    )


def repeated_keys(dimensions: Sequence[Dimension]) -> DataFrame:
    """Count duplicate dimension ``keys`` at each ``step`` of a join chain. If there are none, no join fans out."""
    counts = {
        dim.name: dim.table.groupBy(*columns(dim.keys)).agg(F.count("*").alias(COPIES))
        for dim in dimensions
    }
    duplicate_key_count = F.count_if(F.col(COPIES) > 1).alias("keys")
    return union_labelled(
        {
            name: key_counts.agg(duplicate_key_count)
            for name, key_counts in counts.items()
        },
        "step",
    )


def join_audit(
    facts: DataFrame, dimensions: Sequence[Dimension], hot: SkewedKeys | None = None
) -> DataFrame:
    """Count the rows that would be unmatched or fan out at each ``step`` of a chain of left joins.

    Each dimension's per-key counts are joined instead of its rows, so the audit stays cheap even when the actual join
    would explode. A column used as a later join key must be functionally dependent on the keys of the step that adds it.
    """
    keys = dict.fromkeys(key for dimension in dimensions for key in dimension.keys)
    facts = facts.select(
        *columns(key for key in [*keys, ROW_INDEX] if key in facts.columns)
    )
    missing_keys = [key for key in keys if key not in facts.columns]
    rows_before = F.lit(1)
    count_dimensions = []
    metrics = {}
    for dimension in dimensions:
        match_count = to_column(f"_matches_{dimension.name}")
        added_keys = [key for key in missing_keys if key in dimension.table.columns]
        missing_keys = [key for key in missing_keys if key not in added_keys]
        key_counts = dimension.table.groupBy(*columns(dimension.keys)).agg(
            F.count("*").alias(f"_matches_{dimension.name}"),
            *[F.max(to_column(key)).alias(key) for key in added_keys],
        )
        count_dimensions.append(Dimension(dimension.name, key_counts, dimension.keys))
        rows_after = rows_before * F.coalesce(match_count, F.lit(1))
        metrics[dimension.name] = [
            total(rows_before).alias("rows_before"),
            total(rows_after).alias("rows_after"),
            total(rows_before, match_count.isNull()).alias("unmatched_rows"),
            total(rows_before, match_count > 1).alias("multiplied_rows"),
            F.coalesce(F.max(match_count), F.lit(0)).alias("max_matches"),
        ]
        rows_before = rows_after
    return _aggregate_to_rows(enrich(facts, count_dimensions, hot), metrics, "step")


def iqr_outliers(
    df: DataFrame,
    measures: Sequence[str],
    iqr_factor: float = 1.5,
    output_col: str = "outlying",
) -> DataFrame:
    """Add an array column listing the measures for which the row falls outside the IQR fences."""
    quartiles = quantiles(df, measures, {"q1": 0.25, "q3": 0.75})
    limits_df = quartiles.withColumn("fences", F.array(*fences("q1", "q3", iqr_factor)))
    fence_cols = {measure: f"_fences_{measure}" for measure in measures}
    outlier_exprs = [
        F.when(~nan_as_null(m).between(to_column(f)[0], to_column(f)[1]), m)
        for m, f in fence_cols.items()
    ]
    with_fences = with_scalar_columns(
        df, pivot_wide(limits_df, [], "measure", "fences", fence_cols)
    )
    return with_fences.withColumn(
        output_col, F.array_compact(F.array(*outlier_exprs))
    ).drop(*fence_cols.values())


def sigma_limits(
    df: DataFrame, value: str, num_stddevs: float = 3.0, weight: str | None = None
) -> DataFrame:
    """Return one row with ``lower_limit`` and ``upper_limit``: the mean +/- ``num_stddevs`` sample standard deviations.

    ``weight`` names a column of frequency weights, the number of observations that each row represents.
    """
    freq = F.lit(1) if weight is None else to_column(weight)
    values = df.select(nan_as_null(value).alias("value"), freq.alias("copies")).filter(
        "value IS NOT NULL"
    )
    value, freq = F.col("value"), F.col("copies")
    # Shift by an observed value: offsets are exactly 0 for a constant column and stay small for values far from zero.
    offset = value - F.col("origin")
    mean_offset = F.sum(freq * offset) / F.sum(freq)
    stddev = F.sqrt(
        ratio(
            F.sum(freq * offset * offset) - F.sum(freq) * mean_offset * mean_offset,
            F.sum(freq) - 1,
        )
    )
    mean = F.max("origin") + mean_offset
    return with_scalar_columns(values, values.agg(F.min(value).alias("origin"))).agg(
        (mean - num_stddevs * stddev).alias("lower_limit"),
        (mean + num_stddevs * stddev).alias("upper_limit"),
    )


def flag_within(
    df: DataFrame, value: str, limits_df: DataFrame, output_col: str = "within_limits"
) -> DataFrame:
    """Flag values within :func:`sigma_limits`, inclusive. The flag is false if the value or the limits are missing."""
    is_within = (
        to_column(value)
        .between(F.col("lower_limit"), F.col("upper_limit"))
        .eqNullSafe(True)
    )
    return (
        with_scalar_columns(df, limits_df)
        .withColumn(output_col, is_within)
        .drop(*limits_df.columns)
    )
