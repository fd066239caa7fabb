"""Test the byte network against a reference forward pass, numerical gradients and held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import byte_network, quality_classifier
from tallyloom.llm.arrays import flatten_bytes
from tallyloom.llm.byte_network import CHUNK, PADDING_ID, STRIDE, WIDTH, ByteNetwork
from tallyloom.llm.queries import quality_scores
from tallyloom.llm.tables import read_corpus_table
from tallyloom.sources.store import TableStore
from tests.by_hand import area_under_curve
from tests.llm.corpus import EDGE_CASE_ROWS, prose
from tests.support import assert_rows

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed, count=120):
    return prose(seed, count).replace(" ", "### ")


@pytest.fixture(scope="module")
def model():
    texts = pa.array(
        [make_text(seed) for seed in range(20) for make_text in (junk, prose)]
    )
    return byte_network.train_network(
        *flatten_bytes(texts), np.arange(40) % 2, steps=40, seed=1
    )


def reference_probability(model, text):
    data, chunk_features = list(text.encode()), []
    data += [PADDING_ID] * (CHUNK - len(data))
    for start in {*range(0, len(data) - CHUNK, STRIDE), len(data) - CHUNK}:
        windows = [
            model.embedding[data[i : i + WIDTH]].ravel()
            for i in range(start, start + CHUNK - WIDTH + 1)
        ]
        chunk_features.append(
            np.tanh(
                (windows @ model.filters).max(axis=0) @ model.hidden + model.hidden_bias
            )
        )
    return 1 / (
        1
        + np.exp(-np.mean(chunk_features, axis=0) @ model.output - model.output_bias[0])
    )


def test_probabilities_match_reference(model):
    texts = ["", "é", "a" * 128, "ab" * 64 + "#", "x" * 248, prose(1) + junk(2)]
    expected = [reference_probability(model, text) for text in texts]
    assert model.probabilities(*flatten_bytes(pa.array(texts))) == pytest.approx(
        expected, abs=1e-5
    )


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(1)
    labels = np.array([0.0, 1.0, 1.0])
    data = rng.integers(256, size=3 * CHUNK, dtype=np.uint8)
    float64_model = ByteNetwork(*[weights.astype(float) for weights in model])

    def loss(layer, delta):
        perturbed_model = float64_model._replace(
            **{layer: getattr(float64_model, layer) + delta}
        )
        return -np.log(
            abs(1 - labels - perturbed_model.probabilities(data, np.arange(4) * CHUNK))
        ).mean()

    for layer, gradient in (
        float64_model.gradients(data.astype(int).reshape(3, CHUNK), labels)
        ._asdict()
        .items()
    ):
        delta = rng.normal(0, 1e-7, gradient.shape)
        assert (gradient * delta).sum() == pytest.approx(
            (loss(layer, delta) - loss(layer, -delta)) / 2, rel=1e-4
        )


def test_score_depends_on_entire_text(model):
    good_start = prose(1, 2000) + junk(2, 20_000)
    bad_start = junk(1, 2000) + prose(2, 20_000)
    low_score, high_score = model.probabilities(
        *flatten_bytes(pa.array([good_start, bad_start]))
    )
    assert low_score < 0.5 < high_score


def test_saved_model_scores_and_filters_edge_case_rows(spark, odd, model, tmp_path):
    store = TableStore(spark, str(tmp_path))
    quality_classifier.save_quality_model(model, store, "model")
    loaded_model = quality_classifier.load_quality_model(store, "model")
    expected = [
        (doc_id, model.probabilities(*flatten_bytes(pa.array([text or ""])))[0])
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(
        odd.select("doc_id", quality_classifier.quality_score(loaded_model)),
        expected,
        1e-5,
    )
    filtered_df = quality_classifier.drop_low_quality(odd, loaded_model)
    assert filtered_df.dtypes == odd.dtypes
    assert_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id, score in expected if score >= 0.5],
    )
    assert quality_classifier.drop_low_quality(odd.limit(0), loaded_model).isEmpty()


def test_scores_default_to_one_half_without_valid_labels(odd, table):
    labels_df = table(LABELS_SCHEMA, [(1, None), (None, 1), (99, 1), (5, 0), (5, 1)])
    untrained_model = quality_classifier.fit_quality_model(odd, labels_df)
    assert_rows(
        odd.select(quality_classifier.quality_score(untrained_model)).distinct(),
        [(0.5,)],
    )


@pytest.mark.parametrize(
    ("bounds", "rows"), [({}, 30), ({"max_rows": 7}, 7), ({"max_bytes": 450}, 4)]
)
def test_training_sample_respects_row_and_byte_limits(
    documents, table, monkeypatch, bounds, rows
):
    monkeypatch.setattr(
        quality_classifier,
        "train_network",
        lambda data, offsets, labels, *_: len(labels),
    )
    docs_df = documents(f"{n:100}" for n in range(30))
    labels_df = table(LABELS_SCHEMA, [(n, n % 2) for n in range(60)])
    assert quality_classifier.fit_quality_model(docs_df, labels_df, **bounds) == rows


def test_predicts_held_out_labels_without_leakage(spark, small, tmp_path):
    labels_df = read_corpus_table(spark, small, "labels")
    scores_df = quality_scores(spark, small)
    scored = scores_df.join(labels_df, "doc_id").toPandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out]
    assert (
        (held_out.predicted == held_out.quality).mean()
        > 0.95
        < area_under_curve(held_out.quality, held_out.score)
    )

    flipped = F.when(
        F.col("doc_id").isin(held_out.doc_id.tolist()), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    labels_df.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = read_corpus_table(spark, small, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(quality_scores(spark, str(tmp_path)), scores_df, 2e-6)
