"""Test that deep forests on large datasets are fitted in batches of trees and merged into a standard MLlib model."""

import numpy as np
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)

from tallyloom.ml import models
from tallyloom.ml.models import FittedModel, TrainingSet, forest_classifier
from tests.support import assert_rows


@pytest.fixture
def rows(table, monkeypatch):
    """Return points with a noisy label based on the second feature, and lower the row threshold to force batching."""
    monkeypatch.setattr(models, "GROVE_ROWS", 100, raising=False)
    samples = np.random.default_rng(5).random((300, 4)).tolist()
    points = [
        (n, features, int(features[1] + noise / 2 > 0.75))
        for n, (*features, noise) in enumerate(samples)
    ]
    return table("id int, features array<double>, label int", points)


@pytest.fixture
def fitted_sizes(monkeypatch) -> list[int]:
    """Record the number of trees in each forest passed to MLlib for fitting."""
    original_transfer_params = RandomForestClassifier._transfer_params_to_java
    tree_counts = []

    def spy_transfer_params(forest):
        original_transfer_params(forest)
        tree_counts.append(forest.getNumTrees())

    def copy_estimator(forest, extra=None):
        return forest._copyValues(RandomForestClassifier(), extra)

    monkeypatch.setattr(
        RandomForestClassifier, "_transfer_params_to_java", spy_transfer_params
    )
    monkeypatch.setattr(RandomForestClassifier, "copy", copy_estimator)
    return tree_counts


def test_merged_forest_sums_subforest_votes_and_supports_save_and_load(
    rows, fitted_sizes, tmp_path
):
    training = TrainingSet.of(rows, ["id"], "label", 3, classes=2)
    forest = forest_classifier(numTrees=13)
    merged = training.fit(forest)
    assert sorted(fitted_sizes) == [3, 10] and len(merged.model.treeWeights) == 13

    subforests = [
        forest_classifier(numTrees=10),
        forest_classifier(numTrees=3, seed=forest.getSeed() ^ (10 << 32)),
    ]
    first_votes, second_votes, merged_votes = (
        np.array(
            [row.rawPrediction for row in model.transform(training.table).collect()]
        )
        for model in [
            *(subforest.fit(training.table) for subforest in subforests),
            merged.model,
        ]
    )
    assert merged_votes == pytest.approx(first_votes + second_votes)

    merged.model.save(str(tmp_path / "forest"))
    loaded = FittedModel(
        RandomForestClassificationModel.load(str(tmp_path / "forest")), 3
    )
    assert_rows(loaded.classify(rows), merged.classify(rows))
