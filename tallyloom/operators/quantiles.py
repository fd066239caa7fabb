"""Exact quantiles and summary statistics derived from them.

Spark's ``percentile`` collects all distinct values of a group in a single task. This module instead computes value
counts, sorts them into blocks, and rescans only the few blocks that contain a target rank.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, to_column, columns
from tallyloom.functions.numbers import ratio, total
from tallyloom.operators.joins import skew_join
from tallyloom.operators.ranking import (
    BLOCK,
    block_offsets,
    sorted_blocks,
    sum_within_blocks,
)
from tallyloom.operators.reshape import melt
from tallyloom.runtime import materialize, with_size_estimate

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
# Values within this tolerance of an IQR fence are treated as equal to it.
FENCE_TOLERANCE = 1e-9


def approx_quantiles(
    value: ColumnLike, probabilities: Sequence[float], rank_error: float = 1e-4
) -> Column:
    """Return an aggregate that approximates each quantile with an observed value, using a bounded-size sketch."""
    return F.percentile_approx(
        to_column(value), list(probabilities), int(2 / rank_error)
    )


def _distribution(
    df: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count ``rows`` per ``series`` (a group and a measure) and ``value``, and return the counts in sorted blocks."""
    values = melt(
        df, by, {name: to_column(name).cast("double") for name in measures}
    ).filter(~F.isnan("value"))
    series = F.struct(*columns(by), "measure").alias("series")
    counts = (
        values.filter(F.col("value").isNotNull())
        .groupBy(series, "value")
        .agg(F.count("*").alias("rows"))
    )
    return sorted_blocks(counts, ["value"], ["series"])


def _interpolate_quantiles(
    distribution: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    positions = {
        name: (F.col("_group.rows") - 1) * probability
        for name, probability in probabilities.items()
    }
    ranks = F.array(
        *[
            round_fn(position)
            for position in positions.values()
            for round_fn in (F.floor, F.ceil)
        ]
    )
    block_start = F.col("_before.rows")
    target_blocks = block_offsets(distribution, ["series"], {"rows": "rows"}).filter(
        F.exists(
            ranks,
            lambda rank: (block_start <= rank)
            & (rank < block_start + F.col("_inside.rows")),
        )
    )
    ranked = sum_within_blocks(
        distribution.join(with_size_estimate(target_blocks), BLOCK), {"through": "rows"}
    )

    def get_value_at(rank: Column) -> Column:
        return F.min(F.when(rank < block_start + F.col("through"), F.col("value")))

    def interpolate(position: Column) -> Column:
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return F.when(lower == upper, lower).otherwise(
            lower + (upper - lower) * F.max(position % 1)
        )

    return ranked.groupBy("series").agg(
        *[interpolate(position).alias(name) for name, position in positions.items()]
    )


def _flatten_series(df: DataFrame) -> DataFrame:
    return df.select(
        "series.*", *columns(name for name in df.columns if name != "series")
    )


def quantiles(
    df: DataFrame,
    measures: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles as columns, with one row per group and non-empty ``measure``."""
    return _flatten_series(
        _interpolate_quantiles(_distribution(df, measures, by), probabilities)
    )


def describe(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each measure's count, mean, sample stddev, min, exact quartiles and max in one scan of ``df``."""
    distribution = _distribution(df, measures, by)
    value, freq = F.col("value"), F.col("rows")
    quartiles = _interpolate_quantiles(
        distribution, {"25%": 0.25, "50%": 0.5, "75%": 0.75}
    )
    # Subtract the median before squaring to keep the variance numerically stable for values far from zero.
    offset = value - to_column("50%")
    sum_of_squares = F.sum(freq * offset * offset) - F.pow(
        F.sum(freq * offset), 2
    ) / F.sum(freq)
    summary = (
        _with_series_stats(distribution, quartiles)
        .groupBy("series")
        .agg(
            F.sum(freq).alias("count"),
            (F.sum(freq * value) / F.sum(freq)).alias("mean"),
            F.sqrt(ratio(sum_of_squares, F.sum(freq) - 1)).alias("std"),
            F.min(value).alias("min"),
            *[F.max(to_column(name)).alias(name) for name in ("25%", "50%", "75%")],
            F.max(value).alias("max"),
        )
    )
    return _flatten_series(summary)


def _with_series_stats(distribution: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Join ``stats_df``, which has one row per series, onto the distribution."""
    return skew_join(distribution, materialize(stats_df), ["series"])


def fences(q1: ColumnLike, q3: ColumnLike, iqr_factor: float) -> tuple[Column, Column]:
    """Return the lower and upper IQR fences. Only values strictly outside them are outliers."""
    margin = (to_column(q3) - to_column(q1)) * iqr_factor + FENCE_TOLERANCE
    return to_column(q1) - margin, to_column(q3) + margin


def box_stats(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    iqr_factor: float = 1.5,
) -> DataFrame:
    """Compute box plot statistics: quartiles, whiskers (min and max within the IQR fences) and outlier counts."""
    distribution = _distribution(df, measures, by)
    value = F.col("value")
    lower_fence, upper_fence = fences("q1", "q3", iqr_factor)
    inlier_value = F.when(value.between(lower_fence, upper_fence), value)
    grouped = _with_series_stats(
        distribution, _interpolate_quantiles(distribution, QUARTILES)
    ).groupBy("series", *QUARTILES)
    return _flatten_series(
        grouped.agg(
            F.min(inlier_value).alias("low_whisker"),
            F.max(inlier_value).alias("high_whisker"),
            total("rows", value < lower_fence).alias("low_outliers"),
            total("rows", value > upper_fence).alias("high_outliers"),
        )
    )
