"""Hypothesis tests.

Spark aggregates the data to counts and moments per group; p-values are computed from those summary statistics. When a
test is undefined, such as for a single row or constant data, its statistic, p-value and decision are null.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import (
    ColumnLike,
    to_column,
    columns,
    is_finite,
    nan_as_null,
)
from tallyloom.functions.distributions import (
    chi_square_tail,
    f_tail,
    normal_quantile,
    normal_tail,
    evaluate_polynomial,
    t_tail,
)
from tallyloom.functions.numbers import ratio
from tallyloom.operators.aggregates import ratio_of_sums, has_variation
from tallyloom.operators.joins import with_aggregates
from tallyloom.operators.ranking import running_totals
from tallyloom.operators.reshape import cell_counts, repeat_rows
from tallyloom.runtime import checkpoint

Alternative = Literal["two-sided", "greater", "less"]

ALPHA = 0.05
# P-values below this threshold are dominated by floating-point error and are reported as 0.
SMALLEST_P_VALUE = 1e-12

# Polynomial coefficients from Royston (1992), highest power first: corrections to the two outermost Shapiro-Wilk
# weights in 1 / sqrt(n), and the mean and log standard deviation of log(1 - W) in log(n).
_LAST_WEIGHT_COEFFS = (-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0.0)
_SECOND_LAST_WEIGHT_COEFFS = (-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0.0)
_W_MEAN_COEFFS = (0.0038915, -0.083751, -0.31082, -1.5861)
_W_LOG_STDDEV_COEFFS = (0.0030302, -0.082676, -0.4803)
_W_SMALLEST_SAMPLE, _W_LARGEST_SAMPLE = 12, 5000


def _zero_small_p_value(p_value: Column) -> Column:
    return F.when(p_value < SMALLEST_P_VALUE, 0.0).otherwise(p_value)


def _symmetric_p_value(
    survival_fn: Callable[[Column], Column], alternative: Alternative
) -> Column:
    statistic = F.col("statistic")
    tails = {
        "two-sided": (2, F.abs(statistic)),
        "greater": (1, statistic),
        "less": (1, -statistic),
    }
    num_tails, cutoff = tails[alternative]
    return _zero_small_p_value(num_tails * survival_fn(cutoff))


def _add_test_results(
    df: DataFrame, alternative: Alternative, alpha: float
) -> DataFrame:
    """Add z-test and t-test p-values and the t-test decision, computed from ``statistic`` and ``dof``."""
    p_values = {
        "z_p_value": _symmetric_p_value(normal_tail, alternative),
        "t_p_value": _symmetric_p_value(
            lambda statistic: t_tail(statistic, "dof"), alternative
        ),
    }
    return df.withColumns(p_values).withColumn("reject", F.col("t_p_value") < alpha)


def _moments(value: ColumnLike, prefix: str = "") -> list[Column]:
    """Return aggregates for ``count``, ``mean`` and sample ``variance``, which is exactly 0 for constant values."""
    value = nan_as_null(to_column(value).cast("double"))
    variance = F.when(has_variation(value), F.var_samp(value)).when(
        F.count(value) > 1, 0.0
    )
    agg_exprs = {"count": F.count(value), "mean": F.avg(value), "variance": variance}
    return [expr.alias(prefix + name) for name, expr in agg_exprs.items()]


def one_sample_test(
    df: DataFrame,
    value: ColumnLike,
    expected_mean: float,
    by: Sequence[str] = (),
    alternative: Alternative = "two-sided",
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a one-sample z-test and t-test of whether the mean equals ``expected_mean``."""
    stats_df = df.groupBy(*columns(by)).agg(*_moments(value))
    statistic = ratio(F.col("mean") - expected_mean, F.sqrt(ratio("variance", "count")))
    results = stats_df.withColumns(
        {
            "statistic": statistic,
            "dof": F.when(statistic.isNotNull(), F.col("count") - 1),
        }
    )
    return _add_test_results(results, alternative, alpha)


def two_sample_test(
    df: DataFrame,
    first: ColumnLike,
    second: ColumnLike,
    by: Sequence[str] = (),
    equal_variances: bool = False,
    alternative: Alternative = "two-sided",
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a z-test and t-test of whether two independent samples have the same mean.

    Each sample is the non-null values of an expression: two columns, or one column under two conditions. Uses Welch's
    t-test by default, or Student's t-test with a pooled variance if ``equal_variances`` is set.
    """
    stats_df = df.groupBy(*columns(by)).agg(
        *_moments(first, "first_"), *_moments(second, "second_")
    )
    n1, n2, v1, v2 = columns(
        ["first_count", "second_count", "first_variance", "second_variance"]
    )
    if equal_variances:
        dof = n1 + n2 - 2
        pooled_variance = ratio((n1 - 1) * v1 + (n2 - 1) * v2, dof)
        se_squared = ratio(pooled_variance, n1) + ratio(pooled_variance, n2)
    else:
        e1, e2 = ratio(v1, n1), ratio(v2, n2)
        se_squared = e1 + e2
        dof = ratio(
            se_squared * se_squared, ratio(e1 * e1, n1 - 1) + ratio(e2 * e2, n2 - 1)
        )
    statistic = ratio(F.col("first_mean") - F.col("second_mean"), F.sqrt(se_squared))
    results = stats_df.withColumns(
        {"statistic": statistic, "dof": F.when(statistic.isNotNull(), dof)}
    )
    return _add_test_results(results, alternative, alpha)


def anova_oneway(
    df: DataFrame, value: str, group: str, by: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Run a one-way ANOVA F-test for equal group means. To compare columns, melt them into groups first."""
    valid_df = df.dropna(subset=[value, group])
    group_stats = checkpoint(
        valid_df.groupBy(*columns([*by, group])).agg(*_moments(value))
    )
    count, mean = F.col("count"), F.col("mean")
    with_grand_mean = with_aggregates(
        group_stats, {"grand_mean": ratio_of_sums(count * mean, count)}, by
    )
    ms_between = ratio(
        F.sum(count * F.pow(mean - F.col("grand_mean"), 2)), F.count("*") - 1
    )
    ms_within = ratio_of_sums((count - 1) * F.col("variance"), count - 1)
    results = with_grand_mean.groupBy(*columns(by)).agg(
        (F.count("*") - 1).alias("dof_between"),
        F.sum(count - 1).alias("dof_within"),
        ratio(ms_between, ms_within).alias("statistic"),
    )
    results = results.withColumn(
        "p_value", _zero_small_p_value(f_tail("statistic", "dof_between", "dof_within"))
    )
    return results.withColumn("reject", F.col("p_value") < alpha)


def chi_square(
    df: DataFrame,
    first: str,
    second: str,
    by: Sequence[str] = (),
    correction: bool = True,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Pearson's chi-square test of independence, applying Yates' correction to 2x2 tables by default."""
    return chi_square_of_cells(cell_counts(df, first, second, by), correction, alpha)


def chi_square_of_cells(
    cells: DataFrame, correction: bool = True, alpha: float = ALPHA
) -> DataFrame:
    """Compute :func:`chi_square` from the output of ``cell_counts``.

    Only non-empty cells are needed. Each empty cell contributes its expected count to the statistic, and these sum to
    the row count minus the expected counts of the non-empty cells.
    """
    *by, first, second, _ = cells.columns
    table = cells
    for name, keys in {
        "first_margin": [*by, first],
        "second_margin": [*by, second],
        "row_count": by,
    }.items():
        table = with_aggregates(table, {name: F.sum("rows")}, keys, fit_on=cells)

    observed, n = F.col("rows"), F.col("row_count")
    first_margin, second_margin = (
        F.col(name).cast("double") for name in ("first_margin", "second_margin")
    )
    expected = first_margin * second_margin / n
    exact_product = F.col("first_margin").cast("decimal(18,0)") * F.col(
        "second_margin"
    ).cast("decimal(18,0)")
    empty_cell_term = (
        n.cast("decimal(18,0)") * n.cast("decimal(18,0)") - F.sum(exact_product)
    ).cast("double") / n
    uncorrected = F.sum(F.pow(observed - expected, 2) / expected) + empty_cell_term
    # All four cells of a 2x2 table have the same absolute deviation, so any one determines the corrected statistic.
    margin_product = (
        first_margin * (n - first_margin) * second_margin * (n - second_margin)
    )
    deviation = F.greatest(F.abs(observed - expected) - 0.5, F.lit(0.0))
    corrected = F.max(ratio(F.pow(deviation, 2) * F.pow(n, 3), margin_product))
    dof = (F.count_distinct(to_column(first)) - 1) * (
        F.count_distinct(to_column(second)) - 1
    )
    statistic = (
        F.when(dof == 0, 0.0)
        .when(F.lit(correction) & (dof == 1), corrected)
        .otherwise(uncorrected)
    )

    results = table.groupBy(*columns(by), "row_count").agg(
        statistic.alias("statistic"), dof.alias("dof")
    )
    p_value = F.when(F.col("dof") == 0, 1.0).otherwise(
        _zero_small_p_value(chi_square_tail("statistic", "dof"))
    )
    return results.withColumn("p_value", p_value).withColumn(
        "reject", F.col("p_value") <= alpha
    )


def shapiro_wilk(
    df: DataFrame, value: str, by: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Run the Shapiro-Wilk normality test on all finite values, using Royston's weights.

    Only distinct values are sorted; ties are then expanded to one row per rank. The statistic requires at least 12
    values. The p-value is null above 5000 values, where Royston's approximation is no longer valid.
    """
    i, n, x, m = columns(["i", "value_count", "x", "m"])
    values = df.select(
        *columns(by),
        F.when(is_finite(value), to_column(value).cast("double")).alias("x")
    )
    ties = running_totals(
        values.groupBy(*columns(by), x).agg(F.count(x).alias("ties")),
        ["x"],
        {"ties": "ties"},
        by,
    )
    # Keep missing values as one unranked row so that groups with only missing values are still reported.
    ranked = repeat_rows(
        ties.withColumn("ties", F.greatest("ties", F.lit(1))), "ties", number="copy"
    ).withColumns(
        {
            "i": F.when(x.isNotNull(), F.col("ties_so_far") + 1 - F.col("copy")),
            "value_count": F.col("ties_in_all"),
        }
    )
    scored = ranked.withColumn("p", (i - 0.375) / (n + 0.25)).withColumn(
        "m", normal_quantile("p")
    )

    def aggregate_outer_pair(rank: int) -> Column:
        spread = F.max(F.when(i == n + 1 - rank, x)) - F.max(F.when(i == rank, x))
        return F.struct(
            (-F.max(F.when(i == rank, m))).alias("score"), spread.alias("spread")
        )

    sums = scored.groupBy(*columns(by), n).agg(
        F.sum(m * m).alias("mm"),
        (F.covar_pop(m, x) * n).alias("mx"),
        F.when(has_variation(x), F.var_pop(x) * n).alias("xx"),
        aggregate_outer_pair(1).alias("outermost"),
        aggregate_outer_pair(2).alias("second"),
    )

    # The two outermost pairs of values use corrected weights; the inner weights are proportional to the normal scores.
    weighted_sum = F.lit(0.0)
    inner_mm = F.col("mm")
    inner_mx = F.col("mx")
    inner_weight_ss = F.lit(1.0)
    for pair, coeffs in (
        (F.col("outermost"), _LAST_WEIGHT_COEFFS),
        (F.col("second"), _SECOND_LAST_WEIGHT_COEFFS),
    ):
        weight = ratio(pair["score"], F.sqrt("mm")) + evaluate_polynomial(
            1 / F.sqrt(n), coeffs
        )
        weighted_sum += weight * pair["spread"]
        inner_mm -= 2 * F.pow(pair["score"], 2)
        inner_mx -= pair["score"] * pair["spread"]
        inner_weight_ss -= 2 * F.pow(weight, 2)
    weighted_sum += inner_mx * F.sqrt(ratio(inner_weight_ss, inner_mm))
    statistic = F.when(n >= _W_SMALLEST_SAMPLE, ratio(F.pow(weighted_sum, 2), "xx"))
    results = sums.select(*columns(by), n, statistic.alias("statistic"))

    z = (
        F.log1p(-F.col("statistic")) - evaluate_polynomial(F.log(n), _W_MEAN_COEFFS)
    ) / F.exp(evaluate_polynomial(F.log(n), _W_LOG_STDDEV_COEFFS))
    results = results.withColumn(
        "p_value", F.when(n <= _W_LARGEST_SAMPLE, _zero_small_p_value(normal_tail(z)))
    )
    return results.withColumn("reject", F.col("p_value") <= alpha)
