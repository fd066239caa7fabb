"""Test that tree ensemble scoring matches MLlib without redundant computation."""

import tracemalloc

import numpy as np
import pytest
from pyspark.ml.classification import OneVsRestModel
from tallyloom.ml.models import (
    FittedModel,
    TrainingSet,
    boosted_classifier,
    with_vectors,
)
from tests.support import assert_rows


def test_multiclass_predictions_match_mllib_without_python_udfs(table, capsys):
    df = table(
        "id int, features array<double>",
        [(n, [float(n % 3), n / 7]) for n in range(90)],
    )
    fitted = TrainingSet.of(df, ["id"], df.id % 3, 2, classes=3).fit(
        boosted_classifier(3, maxIter=2, maxDepth=2)
    )
    tied_model = OneVsRestModel(
        [fitted.model.models[class_index] for class_index in (0, 1, 1, 2)]
    )
    for model, expected_classes in [(fitted.model, (0, 1, 2)), (tied_model, (0, 1, 3))]:
        predictions_df = FittedModel(model, 2).predict(df).select("id", "predicted")
        assert_rows(predictions_df, [(n, expected_classes[n % 3]) for n in range(90)])
        assert_rows(
            predictions_df,
            model.transform(with_vectors(df, 2)).select("id", "prediction"),
        )
        predictions_df.explain()
        assert "EvalPython" not in capsys.readouterr().out
