"""Common reporting aggregations: frequencies, shares, rates, uplifts, profiles and correlations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, to_column, columns, is_finite
from tallyloom.functions.numbers import percent, percent_change, ratio, total
from tallyloom.operators.joins import with_aggregates
from tallyloom.operators.reshape import melt, stack
from tallyloom.runtime import checkpoint


def value_counts(
    df: DataFrame,
    attributes: Sequence[str] | Mapping[str, ColumnLike],
    by: Sequence[str] = (),
    name: str = "rows",
    dropna: bool = True,
) -> DataFrame:
    """Count rows per ``attribute`` and ``level`` in one pass. Attributes must have the same data type."""
    melted_df = melt(df, by, attributes, "attribute", "level")
    if dropna:
        melted_df = melted_df.dropna(subset=["level"])
    return melted_df.groupBy(*columns(by), "attribute", "level").agg(
        F.count("*").alias(name)
    )


def modes(
    df: DataFrame,
    attributes: Sequence[str] | Mapping[str, ColumnLike],
    by: Sequence[str] = (),
    name: str = "rows",
) -> DataFrame:
    """Return the most frequent ``level`` of each ``attribute``, keeping all ties even if every value is tied."""
    counts_df = checkpoint(value_counts(df, attributes, by, name))
    with_max_df = with_aggregates(
        counts_df, {"_most": F.max(to_column(name))}, [*by, "attribute"]
    )
    return with_max_df.filter(to_column(name) == F.col("_most")).drop("_most")


def with_shares(
    df: DataFrame, shares: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each measure's percentage of its overall or group total; ``shares`` maps output columns to measures."""
    with_totals_df = with_aggregates(
        df, {name: F.sum(to_column(measure)) for name, measure in shares.items()}, by
    )
    return with_totals_df.withColumns(
        {name: percent(measure, name) for name, measure in shares.items()}
    )


def component_totals(
    df: DataFrame, components: Mapping[str, ColumnLike], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and ``component`` with its summed ``amount`` and ``share_pct`` of the group total."""
    sums_df = df.groupBy(*columns(by)).agg(
        *[total(value).alias(name) for name, value in components.items()]
    )
    group_total = sum(columns(components), F.lit(0)).alias("_whole")
    melted_df = melt(
        sums_df, [*by, group_total], list(components), "component", "amount"
    )
    return melted_df.withColumn("share_pct", percent("amount", "_whole")).drop("_whole")


def column_proportions(
    df: DataFrame, array_col: str, width: int, name: str
) -> DataFrame:
    """Normalise a matrix, stored as one ``width``-element array per row, by its column sums and add it as ``name``."""
    sums = F.array(
        *[F.sum(F.get(to_column(array_col), position)) for position in range(width)]
    )
    return with_aggregates(df, {name: sums}).withColumn(
        name, F.zip_with(to_column(array_col), to_column(name), ratio)
    )


def rate(condition: Column) -> Column:
    """Aggregate function: return the percentage of rows that meet the condition."""
    return percent(F.count_if(condition), F.count("*"))


def ratio_of_sums(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Aggregate function: return the overall ratio, which weights each row by its denominator."""
    return ratio(F.sum(to_column(numerator)), F.sum(to_column(denominator)))


def mean_of_ratios(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Aggregate function: return the unweighted mean of the per-row ratios, ignoring undefined ones."""
    return F.avg(ratio(numerator, denominator))


def has_variation(value: ColumnLike) -> Column:
    """Aggregate function: return whether any values differ. Unlike a variance check, this has no rounding error."""
    return F.coalesce(F.min(to_column(value)) < F.max(to_column(value)), F.lit(False))


def per_entity_ratio(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], entity: str, name: str
) -> DataFrame:
    """Sum measures per key, count distinct entities as ``name`` and add ``MEASURE_per_ENTITY`` columns."""
    sums = [total(measure).alias(measure) for measure in measures]
    totals_df = df.groupBy(*columns(keys)).agg(
        *sums, F.count_distinct(to_column(entity)).alias(name)
    )
    return totals_df.withColumns(
        {f"{measure}_per_{entity}": ratio(measure, name) for measure in measures}
    )


def uplift(
    df: DataFrame,
    measure: str,
    comparisons: Mapping[str, tuple[Column, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare a measure's mean between treated and baseline rows, for several ``comparison`` pairs in one pass."""

    def aggregate_cohorts(treated: Column, baseline: Column) -> Column:
        cohorts = {"treated": treated, "baseline": baseline}
        counts = [
            F.count_if(condition).alias(f"{cohort}_rows")
            for cohort, condition in cohorts.items()
        ]
        means = [
            F.avg(F.when(condition, to_column(measure))).alias(f"{cohort}_mean")
            for cohort, condition in cohorts.items()
        ]
        return F.struct(*counts, *means)

    summary_df = df.groupBy(*columns(by)).agg(
        *[
            aggregate_cohorts(*conditions).alias(name)
            for name, conditions in comparisons.items()
        ]
    )
    melted_df = melt(summary_df, by, list(comparisons), "comparison").select(
        *columns(by), "comparison", "value.*"
    )
    return melted_df.withColumn(
        "uplift_pct", percent_change("treated_mean", "baseline_mean")
    )


def entity_profile(
    df: DataFrame,
    key: str,
    order_by: str,
    sum_cols: Sequence[str],
    mean_cols: Sequence[str],
    first_cols: Sequence[str],
) -> DataFrame:
    """Return sums, means and first non-null values by ``order_by`` per entity, breaking ties by lowest value.

    Rows are pre-aggregated by entity and ``first_cols`` with a hash aggregate, which leaves only a few rows for the
    sort-based aggregate that selects the first values.
    """
    partial_agg_df = df.groupBy(*columns([key, *first_cols])).agg(
        F.min(to_column(order_by)).alias("_since"),
        *[F.sum(to_column(name)).alias(name) for name in [*sum_cols, *mean_cols]],
        *[F.count(to_column(name)).alias(f"_count_{name}") for name in mean_cols],
    )

    def get_first_non_null(name: str) -> Column:
        sort_key = F.struct(
            F.isnull("_since"), "_since", to_column(name).alias("value")
        )
        return F.min(F.when(to_column(name).isNotNull(), sort_key))["value"]

    return partial_agg_df.groupBy(to_column(key)).agg(
        *[total(name).alias(name) for name in sum_cols],
        *[ratio_of_sums(name, f"_count_{name}").alias(name) for name in mean_cols],
        *[get_first_non_null(name).alias(name) for name in first_cols],
    )


def correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column pair's Pearson correlation over rows where both are finite; null if either is constant."""
    projections = {
        index: {
            "x": to_column(x_name).cast("double"),
            "y": to_column(y_name).cast("double"),
        }
        for index, (x_name, y_name) in enumerate(pairs)
    }
    points_df = stack(df, by, "pair", projections)
    both_finite = is_finite("x") & is_finite("y")
    points_df = points_df.withColumns(
        {"x": F.when(both_finite, F.col("x")), "y": F.when(both_finite, F.col("y"))}
    )
    if not by:
        all_pairs_df = df.sparkSession.range(len(pairs), numPartitions=1).select(
            F.col("id").cast("int").alias("pair")
        )
        points_df = points_df.unionByName(all_pairs_df, allowMissingColumns=True)
    coefficient = ratio(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    clamped = (
        F.when(coefficient > 1, 1.0).when(coefficient < -1, -1.0).otherwise(coefficient)
    )
    summary_df = points_df.groupBy(*columns(by), "pair").agg(
        F.count("x").alias("pair_count"),
        F.when(has_variation("x") & has_variation("y"), clamped).alias("correlation"),
    )
    x_name, y_name = (F.get(F.lit(list(names)), F.col("pair")) for names in zip(*pairs))
    return summary_df.select(
        *columns(by),
        x_name.alias("first_column"),
        y_name.alias("second_column"),
        "pair_count",
        "correlation",
    )


def correlation_matrix(
    df: DataFrame, cols: Sequence[str], min_abs: float | None = None
) -> DataFrame:
    """Return the correlation matrix's strict lower triangle, optionally filtered to ``abs(correlation) >= min_abs``."""
    matrix_df = correlations(
        df, [(x_name, y_name) for i, x_name in enumerate(cols) for y_name in cols[:i]]
    )
    return (
        matrix_df
        if min_abs is None
        else matrix_df.filter(F.abs("correlation") >= min_abs)
    )
