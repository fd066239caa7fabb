"""Feature scaling and one-hot encoding with separate fit and transform steps."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import to_column, is_finite
from tallyloom.operators.cleaning import get_columns_by_category
from tallyloom.operators.reshape import MAX_TABLE_WIDTH, melt
from tallyloom.runtime import run_concurrently
from tallyloom.sources.literals import literal_table

FEATURES_COL = "features"

Scaling = Literal["minmax", "standard"]


class ScalerParams(NamedTuple):
    """Parameters for scaling a value as ``(value - offset) / divisor``. Missing values are imputed with ``mean``."""

    offset: float
    divisor: float
    mean: float


def _fit_scales(
    df: DataFrame, names: Sequence[str], scaling: Scaling
) -> dict[str, ScalerParams]:
    def build_params_expr(name: str) -> Column:
        value = F.when(is_finite(name), to_column(name).cast("double"))
        low = F.min(value)
        high = F.max(value)
        mean = F.avg(value)
        offset, divisor = {
            "minmax": (low, high - low),
            "standard": (mean, F.stddev_pop(value)),
        }[scaling]
        constant = F.coalesce(low, F.lit(0.0))
        return F.when(low < high, F.array(offset, divisor, mean)).otherwise(
            F.array(constant, F.lit(1.0), constant)
        )

    fitted_params = (
        df.agg(*[build_params_expr(name) for name in names]).first() if names else []
    )
    return {name: ScalerParams(*params) for name, params in zip(names, fitted_params)}


def _fit_levels(df: DataFrame, names: Sequence[str]) -> dict[str, list[str]]:
    if not names:
        return {}
    levels_df = (
        melt(df, [], {name: to_column(name).cast("string") for name in names})
        .dropna()
        .distinct()
    )
    level_rows = (
        levels_df.orderBy("measure", "value").limit(MAX_TABLE_WIDTH + 1).collect()
    )
    if len(level_rows) > MAX_TABLE_WIDTH:
        raise ValueError(
            f"{list(names)} have more than {MAX_TABLE_WIDTH} levels, too many to encode one by one."
        )
    numeric_cols = get_columns_by_category(df, "number")
    return {
        name: sorted(
            (level for col_name, level in level_rows if col_name == name),
            key=float if name in numeric_cols else str,
        )
        for name in names
    }


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted scaler parameters for numeric columns and one-hot encoded levels for categorical columns."""

    scales: Mapping[str, ScalerParams]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str] = (),
        scaling: Scaling = "minmax",
        drop_first: bool = True,
    ) -> "FeatureEncoder":
        """Fit scaler parameters and categorical levels on ``df``.

        'minmax' maps the fitted range to [0, 1] without clipping new data; 'standard' subtracts the mean and divides by
        the population standard deviation. Constant columns scale to 0. ``drop_first`` omits the indicator for each
        column's lowest level.
        """
        fit_jobs = [
            partial(_fit_scales, df, numeric, scaling),
            partial(_fit_levels, df, categorical),
        ]
        scales, levels = run_concurrently(df.sparkSession, lambda job: job(), fit_jobs)
        return cls(
            scales,
            {
                name: values[drop_first:]
                for name, values in levels.items()
                if values[drop_first:]
            },
        )

    @property
    def names(self) -> list[str]:
        """Feature names in vector order: numeric columns, then indicators named ``column_level``."""
        return [
            *self.scales,
            *(
                f"{name}_{level}"
                for name, levels in self.levels.items()
                for level in levels
            ),
        ]

    @property
    def partners(self) -> dict[int, int]:
        """Index pairs of adjacent, mutually exclusive indicators within each categorical column."""
        pairs, start = {}, len(self.scales)
        for levels in self.levels.values():
            pairs |= {i: i + 1 for i in range(start, start + len(levels) - 1, 2)}
            start += len(levels)
        return pairs

    def scaled(self, name: str) -> Column:
        """Scale a numeric column using its fitted parameters."""
        offset, divisor, mean = self.scales[name]
        return (
            F.when(is_finite(name), to_column(name).cast("double")).otherwise(mean)
            - offset
        ) / divisor

    def _indicators(self, name: str) -> Column:
        """One-hot encode a column by slicing a constant zero-padded array so its single 1 is at the level's index."""
        levels = list(self.levels[name])
        zeros = F.array_repeat(F.lit(0.0), len(levels))
        position = F.coalesce(
            F.array_position(F.lit(levels), to_column(name).cast("string")).cast("int"),
            F.lit(0),
        )
        return F.slice(
            F.concat(zeros, F.lit([1.0]), zeros),
            len(levels) + 2 - position,
            len(levels),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector. Null and unseen levels are encoded as all zeros, so no rows are dropped."""
        scaled_values = F.array(*[self.scaled(name) for name in self.scales]).cast(
            "array<double>"
        )
        return df.withColumn(
            FEATURES_COL,
            F.concat(scaled_values, *[self._indicators(name) for name in self.levels]),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the encoder as one row per feature, for storage alongside a model."""
        rows = [(name, None, *params) for name, params in self.scales.items()]
        rows += [
            (name, level, None, None, None)
            for name, levels in self.levels.items()
            for level in levels
        ]
        schema = "position int, column_name string, level string, offset double, divisor double, mean double"
        return literal_table(
            spark, [(position, *row) for position, row in enumerate(rows)], schema
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "FeatureEncoder":
        """Restore an encoder from the output of :meth:`to_table`."""
        scales, levels = {}, {}
        for row in sorted(table.collect(), key=lambda row: row.position):
            if row.level is None:
                scales[row.column_name] = ScalerParams(
                    row.offset, row.divisor, row.mean
                )
            else:
                levels.setdefault(row.column_name, []).append(row.level)
        return cls(scales, levels)


def standardise_features(df: DataFrame, fit_on: DataFrame) -> DataFrame:
    """Standardise all features, including indicators, with the mean and population standard deviation of ``fit_on``."""
    by_position = fit_on.select(F.posexplode(FEATURES_COL)).groupBy("pos")
    stddev = F.when(F.min("col") < F.max("col"), F.stddev_pop("col")).otherwise(1.0)
    stats = sorted(by_position.agg(F.avg("col"), stddev).collect())
    means, stddevs = (
        F.lit([row[stat_idx] for row in stats]).cast("array<double>")
        for stat_idx in (1, 2)
    )
    return df.withColumn(
        FEATURES_COL,
        F.transform(
            FEATURES_COL, lambda x, i: (x - F.get(means, i)) / F.get(stddevs, i)
        ),
    )


def scale_columns(
    df: DataFrame, names: Sequence[str], scaling: Scaling = "minmax"
) -> DataFrame:
    """Fit a scaler on ``df`` and replace the given columns with their scaled values."""
    encoder = FeatureEncoder.fit(df, names, scaling=scaling)
    return df.withColumns({name: encoder.scaled(name) for name in names})
