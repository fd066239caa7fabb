"""Test that the number of rows per training task is bounded regardless of the core count."""

import pytest
from pyspark import SparkContext
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tallyloom.ml import models


def get_max_partition_row_count(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_large_training_set_has_more_partitions_than_cores(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    df = spark.range(300_000).withColumn("features", F.array(F.col("id") / 7))
    training = models.TrainingSet.of(df, ["id"], "id", 1)
    assert (
        training.table.count() == 300_000
        and get_max_partition_row_count(training.table) <= 250_000
    )


def test_logistic_regression_repartitions_a_single_large_partition(spark, monkeypatch):
    monkeypatch.setattr(models.TrainingSet, "fit", lambda training, _: training.table)
    df = spark.range(300_000, numPartitions=1).withColumn(
        "features", F.array(F.col("id") % 2 / 2)
    )
    training_df = models.fit_logistic(df, F.col("id") % 3 == 0, 1)
    assert tuple(training_df.agg(F.count("*"), F.sum("label")).first()) == (
        300_000,
        100_000,
    )
    assert get_max_partition_row_count(training_df) <= 250_000


@pytest.mark.parametrize(
    ("task_bytes", "tasks"), [(1_000_000, 3), (20_000, 6), (1, 12)]
)
def test_boosting_partition_count_is_smallest_sufficient_multiple_of_cores(
    spark, monkeypatch, task_bytes, tasks
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    monkeypatch.setattr(models, "MOST_ROWS_PER_TASK", 100)
    monkeypatch.setattr(models, "BOOSTED_BYTES_PER_TASK", task_bytes, raising=False)
    monkeypatch.setattr(GBTRegressor, "_fit", lambda _, dataset: dataset)
    df = spark.range(1000).withColumn("features", F.array(F.col("id") / 7))
    training_df = (
        models.TrainingSet.of(df, ["id"], "id", 1).fit(models.boosted_regressor()).model
    )
    assert (training_df.count(), training_df.rdd.getNumPartitions()) == (1000, tasks)
    assert get_max_partition_row_count(training_df) < 1.3 * 1000 / tasks
