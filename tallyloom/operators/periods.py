"""Time series operators: lags, period-over-period changes, calendar aggregation and coverage.

The window operators expect input that is already aggregated to one row per entity and period. Each window partition
then holds at most one row per calendar period, regardless of the entity's source row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, to_column, columns, alias_columns
from tallyloom.functions.dates import date_part
from tallyloom.functions.numbers import ratio, total
from tallyloom.operators.reshape import expand_date_range, melt, pivot_wide, stack


def period_window(by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by entity and ordered by period, oldest first."""
    return Window.partitionBy(*columns(by)).orderBy(*columns(order_by))


def lag_features(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    lags: Sequence[int],
) -> DataFrame:
    """Add ``lag_N`` columns with the value N rows earlier. If the series has gaps, this is more than N periods back."""
    return df.withColumns(
        {
            f"lag_{lag}": F.lag(to_column(value), lag).over(period_window(by, order_by))
            for lag in lags
        }
    )


def pct_change(
    df: DataFrame,
    order_by: Sequence[str],
    measures: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's percentage change from the previous row: 0 on the first row, null after a zero."""
    window = period_window(by, order_by)
    is_first = F.row_number().over(window) == 1
    return df.withColumns(
        {
            name: F.when(is_first, 0.0).otherwise(
                100 * (ratio(measure, F.lag(to_column(measure)).over(window)) - 1)
            )
            for name, measure in measures.items()
        }
    )


def period_diff(
    df: DataFrame,
    order_by: Sequence[str],
    measures: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's difference from the previous row; null on the first row."""
    window = period_window(by, order_by)
    return df.withColumns(
        {
            name: to_column(m) - F.lag(to_column(m)).over(window)
            for name, m in measures.items()
        }
    )


def calendar_profile(
    df: DataFrame,
    time_col: str,
    parts: Mapping[str, str],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by date parts. ``parts`` maps output column names to parts, such as ``{"hour_of_day": "hour"}``."""
    keys = alias_columns(
        {name: date_part(time_col, part) for name, part in parts.items()}
    )
    return (
        df.filter(to_column(time_col).isNotNull())
        .groupBy(*columns(by), *keys)
        .agg(*alias_columns(measures))
    )


def compare_series(
    df: DataFrame,
    index: Sequence[str],
    series: ColumnLike,
    column_names: Mapping[object, str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Pivot series, such as years or cities, into one column each, with one row per index and ``measure``."""
    filtered_df = df.withColumn("_series", to_column(series)).filter(
        F.col("_series").isin(list(column_names))
    )
    agg_df = filtered_df.groupBy(*columns(index), "_series").agg(
        *alias_columns(measures)
    )
    long_df = melt(agg_df, [*index, "_series"], list(measures))
    return pivot_wide(long_df, [*index, "measure"], "_series", "value", column_names)


_PERIOD_END = {
    "week": lambda day: F.date_add(day, 6 - F.weekday(day)),
    "month": F.last_day,
    "year": lambda day: F.make_date(F.year(day), F.lit(12), F.lit(31)),
}


def resample(
    df: DataFrame,
    date_col: str,
    frequencies: Sequence[str],
    amounts: Mapping[str, ColumnLike],
    by: Sequence[str] = (),
    fill_gaps: bool = True,
) -> DataFrame:
    """Sum amounts per week (Monday to Sunday), month or year, labelling each period by its end date.

    If ``fill_gaps`` is set, missing periods between a group's first and last period are filled with zeros.
    """
    daily_df = calendar_profile(
        df,
        date_col,
        {"_day": "date"},
        {name: total(amount) for name, amount in amounts.items()},
        by,
    )
    if fill_gaps:
        range_end = F.coalesce(
            F.date_sub(F.lead("_day").over(period_window(by, ["_day"])), 1),
            F.col("_day"),
        )
        padded_df = expand_date_range(
            daily_df.withColumns({"_from": F.col("_day"), "_to": range_end}),
            "_from",
            "_to",
            "_day",
        )
        is_observed = F.col("_day") == F.col("_from")
        daily_df = padded_df.withColumns(
            {name: F.when(is_observed, to_column(name)) for name in amounts}
        )
    period_ends = {
        frequency: _PERIOD_END[frequency](F.col("_day")) for frequency in frequencies
    }
    periods_df = melt(
        daily_df, [*by, *amounts], period_ends, "period_kind", "period_end"
    )
    return periods_df.groupBy(*columns(by), "period_kind", "period_end").agg(
        *[total(n).alias(n) for n in amounts]
    )


def period_coverage(df: DataFrame, date_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``rows`` and ``months_present`` counts and the ``missing_months`` array per group and ``year``."""
    months = F.collect_set(F.month(to_column(date_col)))
    measures = {
        "rows": F.count("*"),
        "months_present": F.size(months),
        "missing_months": F.array_except(F.sequence(F.lit(1), F.lit(12)), months),
    }
    return calendar_profile(df, date_col, {"year": "year"}, measures, by)


def count_open_intervals(
    df: DataFrame,
    by: Sequence[str],
    start: str,
    end: str,
    date_col: str,
    count_col: str,
) -> DataFrame:
    """Count the open intervals per group and day, with inclusive bounds. Days with no open interval are omitted.

    Only the days on which the count changes are shuffled. The date ranges between them are expanded last, so the cost
    scales with the output size rather than the total length of overlapping intervals.
    """
    boundaries = {
        "opens": {"_from": start, "_change": F.lit(1)},
        "closes": {"_from": F.date_add(to_column(end), 1), "_change": F.lit(-1)},
    }
    deltas_df = stack(
        df.filter(to_column(start) <= to_column(end)), by, "_border", boundaries
    )
    window = period_window(by, ["_from"])
    ranges_df = (
        deltas_df.groupBy(*columns(by), "_from")
        .agg(F.sum("_change").alias("_change"))
        .withColumns(
            {
                count_col: F.sum("_change").over(window),
                "_to": F.date_sub(F.lead("_from").over(window), 1),
            }
        )
        .filter(to_column(count_col) > 0)
    )
    return expand_date_range(ranges_df, "_from", "_to", date_col).select(
        *columns([*by, date_col, count_col])
    )
