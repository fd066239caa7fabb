"""Aggregated data for histograms and pair plots, small enough to pass to any plotting tool."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import (
    ColumnLike,
    all_of,
    to_column,
    columns,
    is_finite,
)
from tallyloom.operators.joins import with_aggregates
from tallyloom.operators.reshape import fill_grid, stack
from tallyloom.runtime import checkpoint

# Prevents floating-point error from placing a value that lies exactly on a bin edge in the previous bin.
EDGE_TOLERANCE = 1e-9


def _bin_index(
    value: ColumnLike, low: ColumnLike, high: ColumnLike, bins: int
) -> Column:
    """Return the zero-based equal-width bin index. The maximum, and thus a constant column, maps to the last bin."""
    value, low, high = columns([value, low, high])
    index = F.floor(F.try_divide(bins * (value - low), high - low) + EDGE_TOLERANCE)
    return F.least(index, F.lit(bins - 1)).cast("int")


def histogram(
    df: DataFrame,
    measures: Sequence[str],
    bins: int,
    by: Sequence[str] = (),
    weights: Mapping[str, str] | None = None,
    name: str = "rows",
) -> DataFrame:
    """Count rows in equal-width bins of each ``measure``, or sum its weight column if given in ``weights``.

    All groups share a measure's bins, which span its finite values. Empty bins are zero-filled. ``df`` is scanned once.
    """
    projections = {
        m: {
            "value": to_column(m).cast("double"),
            name: (weights or {}).get(m, F.lit(1)),
        }
        for m in measures
    }
    values_df = stack(df, by, "measure", projections).filter(is_finite("value"))
    weight_sum = F.sum(to_column(name)).alias(name)
    counts_df = checkpoint(
        values_df.groupBy(*columns(by), "measure", "value").agg(weight_sum)
    )
    with_range_df = with_aggregates(
        counts_df, {"_low": F.min("value"), "_high": F.max("value")}, ["measure"]
    )
    group_cols = [*by, "measure", "_low", "_high"]
    binned_df = with_range_df.groupBy(
        *columns(group_cols), _bin_index("value", "_low", "_high", bins).alias("bin")
    ).agg(weight_sum)
    grid_df = fill_grid(
        binned_df, group_cols, "bin", name, F.sequence(F.lit(0), F.lit(bins - 1))
    )

    def get_bin_edge(index: Column) -> Column:
        return F.col("_low") + index * (F.col("_high") - F.col("_low")) / bins

    lower = get_bin_edge(F.col("bin")).alias("lower_edge")
    upper = get_bin_edge(F.col("bin") + 1).alias("upper_edge")
    return grid_df.select(*columns(by), "measure", "bin", lower, upper, to_column(name))


def pair_density(
    df: DataFrame, measures: Sequence[str], hue: str, bins: int, name: str = "rows"
) -> DataFrame:
    """Compute a 2D histogram per measure pair and ``hue``. A measure paired with itself gives its 1D histogram."""
    valid_df = df.filter(
        to_column(hue).isNotNull() & all_of(is_finite(measure) for measure in measures)
    )
    valid_df = valid_df.select(
        to_column(hue),
        *[to_column(measure).cast("double").alias(measure) for measure in measures],
    )
    ranges = {
        f"_span_{m}": F.array(F.min(to_column(m)), F.max(to_column(m)))
        for m in measures
    }
    binned_df = with_aggregates(valid_df, ranges).withColumns(
        {
            m: _bin_index(
                m, to_column(f"_span_{m}")[0], to_column(f"_span_{m}")[1], bins
            )
            for m in measures
        }
    )
    projections = {
        index: {"x_column": F.lit(x), "y_column": F.lit(y), "x_bin": x, "y_bin": y}
        for index, (x, y) in enumerate(combinations_with_replacement(measures, 2))
    }
    grouped = stack(binned_df, [hue], "_pair", projections).groupBy(
        "x_column", "y_column", to_column(hue), "x_bin", "y_bin"
    )
    return grouped.agg(F.count("*").alias(name))
