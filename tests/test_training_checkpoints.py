"""Test that large gradient-boosted trees are checkpointed after every iteration without changing the model."""

import pytest
from pyspark.sql import functions as F

from tallyloom.ml.models import TrainingSet, boosted_regressor


@pytest.fixture
def training(spark) -> TrainingSet:
    df = spark.range(3000).withColumn("features", F.array(F.col("id") % 4 / 4))
    return TrainingSet.of(df, ["id"], F.col("id") % 8, 1)


def test_large_trees_checkpoint_between_iterations_without_changing_predictions(
    spark, training
):
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    booster = boosted_regressor(maxIter=3, maxDepth=30, minInstancesPerNode=1)
    jobs_start = get_job_count()
    baseline_model = booster.fit(training.table)
    jobs_mid = get_job_count()
    model = training.fit(booster).model
    jobs_end = get_job_count()
    assert (
        model.getCheckpointInterval() == 1
        and jobs_end - jobs_mid == jobs_mid - jobs_start + 2
    )
    assert (
        model.transform(training.table).collect()
        == baseline_model.transform(training.table).collect()
    )


@pytest.mark.parametrize(
    "settings",
    [{"maxDepth": 10}, {"minWeightFractionPerNode": 0.05}, {"checkpointInterval": 4}],
)
def test_checkpoint_interval_is_unchanged_for_small_trees_or_when_set_explicitly(
    training, settings
):
    booster = boosted_regressor(
        **{"maxIter": 1, "maxDepth": 30, "minInstancesPerNode": 1} | settings
    )
    assert training.fit(booster).model.getCheckpointInterval() == settings.get(
        "checkpointInterval", 10
    )
