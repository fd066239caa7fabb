"""Test that shuffle files do not accumulate during training."""

import time

from pyspark.ml import Estimator
from pyspark.sql import functions as F

from tallyloom import runtime
from tallyloom.ml.models import TrainingSet, forest_regressor


def test_shuffles_of_completed_tree_levels_are_cleaned_up_during_fit(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "RELEASE_SECONDS", 1)
    jvm_context = spark.sparkContext._jsc.sc()
    is_registered = jvm_context.env().mapOutputTracker().containsShuffle
    remaining_shuffle_ids = []

    class ShuffleTrackingEstimator(Estimator):
        def _fit(self, dataset):
            start_id = jvm_context.newShuffleId()
            model = forest_regressor(numTrees=2, maxDepth=3).fit(dataset)
            shuffle_ids = range(start_id + 1, jvm_context.newShuffleId())
            deadline = time.monotonic() + 30
            assert len(shuffle_ids) >= 3
            while any(map(is_registered, shuffle_ids)) and time.monotonic() < deadline:
                time.sleep(0.2)
            remaining_shuffle_ids.extend(filter(is_registered, shuffle_ids))
            return model

    df = spark.range(200).withColumn("features", F.array(F.col("id") / 7))
    TrainingSet.of(df, ["id"], "id", 1).fit(ShuffleTrackingEstimator())
    assert remaining_shuffle_ids == []
