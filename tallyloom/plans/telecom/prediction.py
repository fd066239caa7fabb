"""Churn prediction using k-nearest neighbours (k-NN) on tenure and monthly charges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import all_of, is_finite, alias_columns
from tallyloom.functions.numbers import total
from tallyloom.ml.features import FEATURES_COL
from tallyloom.ml.metrics import classification_report, confusion_matrix
from tallyloom.ml.neighbours import majority, nearest_neighbours, neighbour_labels, vote
from tallyloom.ml.reports import publish_classification
from tallyloom.ml.splits import (
    SPLIT_COL,
    class_shares,
    held_out_rows,
    stratified_split,
    training_rows,
)
from tallyloom.operators.cleaning import drop_missing
from tallyloom.operators.ranking import shuffle_rows
from tallyloom.plans.telecom.churn import FIRST_YEAR_MONTHS
from tallyloom.sources.store import open_run_store
from tallyloom.sources.tables import read_raw

KEY = "customer_id"
FEATURE_COLUMNS = ("tenure", "monthly_charges")


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = read_raw(spark, data_dir, "telecom_customers").filter(
        all_of(map(is_finite, FEATURE_COLUMNS))
    )
    return valid_df.select(KEY, "churn", F.array(*FEATURE_COLUMNS).alias(FEATURES_COL))


def _read_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = drop_missing(_read_points(spark, data_dir), ["churn"])
    return stratified_split(labelled, [KEY], "churn", test_share=0.2)


def _neighbours(
    queries: DataFrame, points: DataFrame, k: int, exclude_self: bool = False
) -> DataFrame:
    return nearest_neighbours(
        queries, points, KEY, len(FEATURE_COLUMNS), k, exclude_self, decimals=6
    )


def stratified_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Shuffle subscribers deterministically and hold out the first 30% per churn class. Also publish class shares."""
    labelled = drop_missing(
        read_raw(spark, data_dir, "telecom_customers").select(KEY, "churn")
    )
    store = open_run_store(spark, data_dir, output)
    holdout = store.read_or_write(
        "holdout",
        lambda: stratified_split(
            shuffle_rows(labelled, [KEY], "shuffle_no"), [KEY], "churn", test_share=0.3
        ),
    )
    store.publish({"holdout_class_shares": class_shares(holdout, "churn")})
    return holdout


def knn_neighbours(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Find each subscriber's ``k`` nearest neighbours, excluding self-matches."""
    points = _read_points(spark, data_dir).drop("churn")
    neighbours = _neighbours(points, points, k, exclude_self=True)
    return neighbours.select(
        KEY, "place", F.col("neighbour")[KEY].alias("neighbour_id"), "squared_distance"
    )


def knn_churn_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 5
) -> DataFrame:
    """Predict churn for a 20% test split by k-NN majority vote and evaluate the predictions."""

    def predict() -> DataFrame:
        points = _read_split_points(spark, data_dir)
        return vote(
            _neighbours(held_out_rows(points), training_rows(points), k),
            [KEY, "churn"],
            "churn",
        )

    store = open_run_store(spark, data_dir, output)
    store.bind_options("knn_predictions", k=k)
    return publish_classification(store, "knn", predict, "churn")


def knn_accuracy_sweep(
    spark: SparkSession, data_dir: str, max_k: int = 12
) -> DataFrame:
    """Compare training and test accuracy for k from 1 to ``max_k`` using a single neighbour search."""
    points = _read_split_points(spark, data_dir)
    neighbours = _neighbours(points, training_rows(points).drop(SPLIT_COL), max_k)
    # Many subscribers share a neighbour label sequence, so aggregate first to avoid recomputing the same vote.
    sequence_counts = (
        neighbour_labels(neighbours, [KEY, "churn", SPLIT_COL], "churn")
        .groupBy("churn", SPLIT_COL, "labels")
        .count()
    )
    sequences_by_k = sequence_counts.withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.lit(max_k)))
    )
    row_count = F.sum("count")
    correct = total(
        "count", majority(F.slice("labels", 1, "k"))["predicted"] == F.col("churn")
    )
    return sequences_by_k.groupBy("k", SPLIT_COL).agg(
        *alias_columns(
            {
                "row_count": row_count,
                "correct": correct,
                "accuracy": correct / row_count,
            }
        )
    )


def churn_classification_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the heuristic that first-year, month-to-month subscribers churn. Also publish its confusion matrix."""
    at_risk = (F.col("contract") == "Month-to-month") & (
        F.col("tenure") <= FIRST_YEAR_MONTHS
    )
    labelled = drop_missing(read_raw(spark, data_dir, "telecom_customers"), ["churn"])
    predictions = labelled.withColumn(
        "predicted", F.when(at_risk, "Yes").otherwise("No")
    )
    store = open_run_store(spark, data_dir, output)
    store.publish(
        {
            "churn_rule_confusion_matrix": confusion_matrix(
                predictions, "churn", "predicted"
            )
        }
    )
    return classification_report(predictions, "churn", "predicted")
