"""Linear regression models of daily revenue on units sold and price changes."""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import all_of, is_finite
from tallyloom.ml.linear import LinearModel, Moments, collect_moments
from tallyloom.ml.metrics import regression_metrics
from tallyloom.ml.splits import (
    SPLIT_COL,
    held_out_rows,
    random_folds,
    random_split,
    training_rows,
)
from tallyloom.operators.cleaning import drop_missing
from tallyloom.operators.joins import with_aggregates
from tallyloom.operators.reshape import melt
from tallyloom.runtime import checkpoint
from tallyloom.sources.literals import literal_table
from tallyloom.sources.tables import read_raw

TARGET = "revenue"
PREDICTORS = ("units", "skus_up", "skus_down", "price_rise", "price_fall")
VARIABLES = (*PREDICTORS, TARGET)
ROW_KEY = ("section_id", "sale_date")
RIDGE_PENALTIES = (0, 1, 10, 100, 1000, 10000)


def _read_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_missing(read_raw(spark, data_dir, "store_days"), ROW_KEY).filter(
        all_of(map(is_finite, VARIABLES))
    )


def _prepare_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[Moments | None, DataFrame]:
    """Split the data and return the training set's moments (``None`` if it is empty) and the test set."""
    split_df = random_split(_read_rows(spark, data_dir), ROW_KEY, test_share=0.3)
    return collect_moments(training_rows(split_df), VARIABLES, F.col(SPLIT_COL)).get(
        "train"
    ), held_out_rows(split_df)


def _coefficients_and_scores(
    models: Mapping[str, LinearModel], test_df: DataFrame
) -> DataFrame:
    """Return coefficients and test metrics per ``model`` and ``term``, scoring all models in a single pass."""
    rows = [(name, *term) for name, model in models.items() for term in model.terms]
    coefficients = literal_table(
        test_df.sparkSession, rows, "model string, term string, coefficient double"
    )
    predictions = {name: model.prediction() for name, model in models.items()} or {
        "none": F.lit(0.0)
    }
    scores = regression_metrics(
        melt(test_df, [TARGET], predictions, "model"), TARGET, "value", ["model"]
    )
    return coefficients.join(scores, "model", "left").withColumnsRenamed(
        {"rmse": "test_rmse", "r2": "test_r2"}
    )


def revenue_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress revenue on units alone and on all five predictors, and score both models on a 30% holdout set."""
    moments, test_df = _prepare_holdout(spark, data_dir)
    feature_sets = {"simple": ["units"], "multiple": PREDICTORS}
    models = {
        name: moments.ridge(features, TARGET)
        for name, features in feature_sets.items()
        if moments
    }
    return _coefficients_and_scores(models, test_df).select(
        "model", "term", "coefficient", "test_rmse", "test_r2"
    )


def revenue_ridge_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge regularization path: coefficients and holdout R-squared for each penalty."""
    moments, test_df = _prepare_holdout(spark, data_dir)
    models = {
        str(alpha): moments.ridge(PREDICTORS, TARGET, alpha)
        for alpha in RIDGE_PENALTIES
        if moments
    }
    ridge_path = _coefficients_and_scores(models, test_df)
    return ridge_path.select(
        F.col("model").cast("int").alias("alpha"), "term", "coefficient", "test_r2"
    )


def revenue_lasso(spark: SparkSession, data_dir: str, alpha: float = 0.3) -> DataFrame:
    """Fit a lasso model of revenue in thousands of euros, shrinking the coefficients of weak predictors to zero."""
    df = _read_rows(spark, data_dir).withColumn(TARGET, F.col(TARGET) / 1000)
    moments = collect_moments(df, VARIABLES, F.lit("all")).get("all")
    terms = moments.lasso(PREDICTORS, TARGET, alpha).terms if moments else []
    return literal_table(spark, terms, "term string, coefficient double")


def revenue_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 6
) -> DataFrame:
    """Cross-validate the linear model: R-squared per fold, with its mean, standard deviation and central 95% range."""
    df = random_folds(_read_rows(spark, data_dir), ROW_KEY, folds)
    moments = collect_moments(df, VARIABLES, F.col("fold"))
    prediction = F.lit(None).cast("double")
    for fold in sorted(moments):
        if train_moments := [
            moments[train_fold] for train_fold in sorted(moments) if train_fold != fold
        ]:
            model = reduce(add, train_moments).ridge(PREDICTORS, TARGET)
            prediction = F.when(F.col("fold") == fold, model.prediction()).otherwise(
                prediction
            )
    scores = regression_metrics(
        df.withColumn("predicted", prediction), TARGET, "predicted", ["fold"]
    )
    summary = {
        "mean_r2": F.avg("r2"),
        "std_r2": F.stddev_pop("r2"),
        "low_r2": F.percentile("r2", 0.025),
        "high_r2": F.percentile("r2", 0.975),
    }
    return with_aggregates(
        checkpoint(scores.select("fold", F.col("rows").alias("test_rows"), "r2")),
        summary,
    )
