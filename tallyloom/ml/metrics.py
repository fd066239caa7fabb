"""Evaluation metrics for prediction DataFrames. Use ``by`` to evaluate multiple models or entities in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, to_column, columns, alias_columns
from tallyloom.functions.numbers import ratio, total
from tallyloom.operators.aggregates import ratio_of_sums, has_variation
from tallyloom.operators.joins import with_aggregates
from tallyloom.operators.ranking import Desc, running_totals
from tallyloom.operators.reshape import (
    fill_grid,
    distinct_levels_array,
    stack,
    union_labelled,
)
from tallyloom.runtime import checkpoint


def regression_scores(actual: ColumnLike, predicted: ColumnLike) -> dict[str, Column]:
    """Return aggregates for ``mse``, ``rmse``, ``mae`` and ``r2``. ``r2`` is null if the actual values are constant."""
    error = to_column(actual) - to_column(predicted)
    mse = F.avg(error * error)
    r2 = F.when(has_variation(actual), 1 - ratio(mse, F.var_pop(to_column(actual))))
    return {"mse": mse, "rmse": F.sqrt(mse), "mae": F.avg(F.abs(error)), "r2": r2}


def regression_metrics(
    df: DataFrame, actual: ColumnLike, predicted: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count (``rows``) and :func:`regression_scores` for each group."""
    return df.groupBy(*columns(by)).agg(
        F.count("*").alias("rows"), *alias_columns(regression_scores(actual, predicted))
    )


def error_trend(
    step: ColumnLike, actual: ColumnLike, predicted: ColumnLike
) -> dict[str, Column]:
    """Return aggregates for the ``slope`` and ``intercept`` of a linear regression of absolute error on ``step``."""
    error = F.abs(to_column(actual) - to_column(predicted))
    return {
        "slope": F.regr_slope(error, to_column(step)),
        "intercept": F.regr_intercept(error, to_column(step)),
    }


def _class_scores(
    true_positives: Column, predicted_count: Column, support: Column
) -> dict[str, Column]:
    scores = {
        "precision": ratio(true_positives, predicted_count),
        "recall": ratio(true_positives, support),
        "f1": ratio(2 * true_positives, predicted_count + support),
    }
    return {name: F.coalesce(score, F.lit(0.0)) for name, score in scores.items()}


def classification_scores(
    actual: ColumnLike, predicted: ColumnLike
) -> dict[str, Column]:
    """Return aggregates for ``accuracy`` and ``error_rate``, plus ``precision``, ``recall`` and ``f1`` for class 1."""
    actual = to_column(actual)
    predicted = to_column(predicted)
    true_positives = F.count_if((actual == 1) & (predicted == 1))
    return {
        "accuracy": ratio(F.count_if(actual == predicted), F.count("*")),
        "error_rate": ratio(F.count_if(actual != predicted), F.count("*")),
        **_class_scores(
            true_positives, F.count_if(predicted == 1), F.count_if(actual == 1)
        ),
    }


def _count_outcomes(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str]
) -> DataFrame:
    predictions_df = df.select(
        *columns(by), *alias_columns({"actual": actual, "predicted": predicted})
    )
    return predictions_df.groupBy(*columns(by), "actual", "predicted").agg(
        F.count("*").alias("rows")
    )


def confusion_matrix(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows`` for each (``actual``, ``predicted``) class pair, including zero counts so the matrix is square."""
    outcomes_df = _count_outcomes(df, actual, predicted, by)
    observed_cols = {"actual": "actual", "predicted": "predicted", "rows": "rows"}
    transposed_cols = {"actual": "predicted", "predicted": "actual", "rows": F.lit(0)}
    cells_df = stack(
        outcomes_df, by, "_side", {"seen": observed_cols, "mirrored": transposed_cols}
    )
    counts_df = cells_df.groupBy(*columns(by), "actual", "predicted").agg(
        F.sum("rows").alias("rows")
    )
    return fill_grid(
        counts_df,
        [*by, "actual"],
        "predicted",
        "rows",
        distinct_levels_array(counts_df, "predicted"),
    )


def classification_report(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and weighted averages, and overall accuracy."""
    outcomes_df = checkpoint(_count_outcomes(df, actual, predicted, by))
    roles = {
        role: {"label": F.col(role).cast("string")} for role in ("actual", "predicted")
    }
    is_actual = F.col("role") == "actual"
    counts = {
        "support": total("rows", is_actual),
        "predicted_count": total("rows", ~is_actual),
        "hits": total("rows", is_actual & (F.col("actual") == F.col("predicted"))),
    }
    scores = {
        f"{name}_score": s
        for name, s in _class_scores(
            *columns(["hits", "predicted_count", "support"])
        ).items()
    }
    per_class_df = (
        stack(outcomes_df, outcomes_df.columns, "role", roles)
        .groupBy(*columns(by), "label")
        .agg(*alias_columns(counts))
    )
    per_class_df = per_class_df.withColumns(scores)

    weightings = {"macro": {"weight": F.lit(1)}, "weighted": {"weight": "support"}}
    averages_df = (
        stack(per_class_df, [*by, *counts, *scores], "label", weightings)
        .groupBy(*columns(by), "label")
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            *[
                ratio_of_sums(F.col(name) * F.col("weight"), "weight").alias(name)
                for name in scores
            ],
        )
    )
    report_df = union_labelled(
        {"class": per_class_df, "average": averages_df}, "row_kind"
    )
    return with_aggregates(
        report_df,
        {"accuracy": ratio_of_sums("hits", "support")},
        by,
        fit_on=per_class_df,
    )


def roc_curve(
    df: DataFrame, is_positive: Column, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one ROC point per distinct score, with the exact AUC on every row. Ties count as half in the AUC."""
    counts = {
        "positives": F.count_if(is_positive),
        "negatives": F.count_if(~is_positive),
    }
    thresholds_df = df.groupBy(*columns(by), to_column(score).alias("threshold")).agg(
        *alias_columns(counts)
    )
    points_df = running_totals(
        thresholds_df, [Desc("threshold")], {name: name for name in counts}, by
    )
    concordant_pairs = F.col("negatives") * (
        F.col("positives_so_far") - F.col("positives") / 2
    )
    auc = ratio(
        F.sum(concordant_pairs), F.sum("positives").cast("double") * F.sum("negatives")
    )
    return with_aggregates(points_df, {"auc": auc}, by).select(
        *columns(by),
        "threshold",
        F.col("positives_so_far").alias("true_positives"),
        F.col("negatives_so_far").alias("false_positives"),
        ratio("positives_so_far", "positives_in_all").alias("tpr"),
        ratio("negatives_so_far", "negatives_in_all").alias("fpr"),
        "auc",
    )
