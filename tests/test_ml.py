"""Test ML components against brute-force references or synthetic data with known structure."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.ml import matrices, metrics, splits
from tallyloom.ml.features import FeatureEncoder
from tallyloom.ml.linear import collect_moments
from tallyloom.ml.models import TrainingSet, boosted_regressor
from tests.support import assert_rows


def error_rate(predicted):
    return metrics.classification_scores("label", predicted)["error_rate"]


def squared_error(predicted):
    return metrics.regression_scores("label", predicted)["mse"]


@pytest.fixture
def random():
    return np.random.default_rng(7)


@pytest.fixture
def points(table):
    """Return a factory that builds a DataFrame of ids, labels and features from a matrix."""

    def build(matrix, labels=None):
        labels = np.zeros(len(matrix)) if labels is None else labels
        rows = [
            (n, int(label), list(row))
            for n, (label, row) in enumerate(zip(labels, matrix))
        ]
        return table("id bigint, label int, features array<double>", rows)

    return build


def test_encoder_learns_only_from_training_data(spark, table):
    schema = "x double, flat int, size int, colour string"
    train_df = table(
        schema, [(2.0, 5, 9, "b"), (4.0, 5, 10, "B"), (math.nan, 5, 2, None)]
    )
    encoder = FeatureEncoder.fit(train_df, ["x", "flat"], ["size", "colour"])
    assert encoder.names == ["x", "flat", "size_9", "size_10", "colour_b"]
    encoded_df = encoder.transform(
        table(schema, [(6.0, 7, 10, "new"), (None, 5, None, "b")])
    )
    assert [row.features for row in encoded_df.collect()] == [
        [2, 2, 0, 1, 0],
        [0.5, 0, 0, 0, 1],
    ]
    assert FeatureEncoder.from_table(encoder.to_table(spark).repartition(3)) == encoder
    assert FeatureEncoder.fit(train_df, ["x"], scaling="standard").scales["x"] == (
        3,
        1,
        3,
    )


def test_stratified_splits_and_folds_are_independent_of_partitioning(
    spark, as_if_large
):
    df = spark.range(1003).withColumn("label", (F.col("id") % 5 == 0).cast("int"))
    split_df = splits.stratified_split(df, ["id"], "label", 0.3)
    assert_rows(
        splits.held_out_rows(split_df).groupBy("label").count(), [(0, 240), (1, 60)]
    )
    assert_rows(
        splits.stratified_split(df.repartition(5), ["id"], "label", 0.3), split_df
    )
    fold_sizes = (
        splits.stratified_folds(df, ["id"], "label", 4)
        .filter("label = 1")
        .groupBy("fold")
        .count()
    )
    assert_rows(fold_sizes, [(1, 51), (2, 50), (3, 50), (4, 50)])


def test_time_split_by_fraction_of_date_range(table):
    days = [
        datetime.date(*day)
        for day in [(2019, 1, 1), (2022, 7, 2), (2022, 7, 3), (2024, 1, 1)]
    ]
    split_df = splits.time_split(
        table("day date", [(day,) for day in days]), "day", 0.7
    )
    assert_rows(split_df, zip(days, ["train", "train", "test", "test"]))


def test_tree_aggregation_of_blocks_matches_numpy(points, random, monkeypatch):
    monkeypatch.setattr(matrices, "SUMS_PER_TASK", 2)
    features = random.normal(size=(100, 3))
    matrix = matrices.BlockedMatrix(points(features).repartition(7), 3)
    assert matrix.total(lambda block: block.T @ block, (3, 3)) == pytest.approx(
        features.T @ features
    )
    assert np.array_equal(
        matrix.lowest(lambda block: block, 4), features[features.argsort(axis=0)[:4].T]
    )


def test_single_partition_blocks_are_redistributed_losslessly(
    points, random, monkeypatch
):
    monkeypatch.setattr(matrices, "FILE_BYTES", 1)
    features = np.column_stack(
        [random.random((9001, 30)) < 0.1, random.normal(size=9001), np.zeros(9001)]
    )
    matrix = matrices.BlockedMatrix(points(features).coalesce(1), 32)
    assert matrix.total(lambda block: block.T @ block, (32, 32)) == pytest.approx(
        features.T @ features
    )
    partition_sizes = (
        matrix._blocks.groupBy(F.spark_partition_id())
        .agg(F.sum(F.length("block")))
        .collect()
    )
    assert (
        len(partition_sizes) > 1
        and sum(size for _, size in partition_sizes) < features.nbytes / 10
    )


def test_least_squares_handles_collinear_and_constant_features(table):
    rows = [(float(n), 2.0 * n, 0.1, 3.0 * n + 1) for n in range(9)]
    df = table("a double, twice double, flat double, y double", rows)
    model = collect_moments(df, df.columns, F.lit("all"))["all"].ridge(
        ["a", "twice", "flat"], "y"
    )
    assert model.weights["flat"] == 0
    assert_rows(df.select(model.prediction()), df.select("y"))


def test_classification_scores_for_known_confusion_matrix(table):
    predictions = table(
        "truth int, guess int",
        [(1, 1)] * 4 + [(0, 1)] * 6 + [(0, 0)] * 172 + [(1, 0)] * 18,
    )
    report = metrics.classification_report(predictions, "truth", "guess").filter(
        "row_kind = 'class'"
    )
    expected = [("1", 0.40, 0.18, 0.25, 0.88), ("0", 0.91, 0.97, 0.93, 0.88)]
    assert_rows(
        report.select(
            "label", "precision_score", "recall_score", "f1_score", "accuracy"
        ),
        expected,
        0.005,
    )
    confusion_df = metrics.confusion_matrix(
        predictions.filter("truth = 1 AND guess = 0"), "truth", "guess"
    )
    assert_rows(confusion_df, [(0, 0, 0), (0, 1, 0), (1, 0, 18), (1, 1, 0)])
