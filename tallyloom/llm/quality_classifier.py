"""Score document quality with a byte-level convolutional network trained on labelled documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.llm.arrays import flatten_bytes
from tallyloom.llm.byte_network import ByteNetwork, train_network
from tallyloom.llm.tables import (
    pack_record,
    unpack_record,
    select_id_and_text,
    sanitized_text,
)
from tallyloom.runtime import materialize
from tallyloom.sources.literals import literal_table
from tallyloom.sources.store import TableStore

MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_BYTES = 48 << 20
TRAINING_STEPS = 1_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = TRAINING_STEPS,
    seed: int = DEFAULT_SEED,
) -> ByteNetwork:
    """Train a model to predict ``labels.quality`` (0 or 1, joined on ``doc_id``) from the full text alone.

    Training runs in a single process, on a seeded sample of at most ``max_rows`` labelled documents and ``max_bytes``
    of text, deduplicated by text and label. Null, unmatched and conflicting labels are excluded. If no labels remain,
    the model predicts 0.5 for every document.
    """
    labels_by_doc = labels.filter("quality IN (0, 1)").groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    valid_labels = labels_by_doc.agg(F.avg("quality").alias("label")).filter(
        "label IN (0, 1)"
    )
    texts = select_id_and_text(docs)
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = (
        valid_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    sampled_docs = texts.filter(F.octet_length("text") <= max_bytes).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        sampled_docs.groupBy("text", "label").agg(
            F.min(F.xxhash64(sample_key, "text")).alias("draw")
        )
    )

    sizes = examples.select("draw", F.octet_length("text").alias("size"))
    running_window = Window.orderBy("draw")
    cumulative_sizes = (
        sizes.orderBy("draw")
        .limit(max_rows)
        .withColumn("bytes", F.sum("size").over(running_window))
    )
    cutoff = (
        cumulative_sizes.filter(F.col("bytes") <= max_bytes)
        .select(F.max("draw"))
        .scalar()
    )
    sample = examples.filter(F.col("draw") <= cutoff).toArrow().sort_by("draw")
    return train_network(
        *flatten_bytes(sample["text"]), sample["label"].to_numpy(), steps, seed
    )


def save_quality_model(model: ByteNetwork, store: TableStore, name: str) -> None:
    """Save the model weights as a table, so that later runs can score without retraining."""
    rows = [
        (layer, weights.shape, weights.ravel())
        for layer, weights in model._asdict().items()
    ]
    store.write(
        name,
        literal_table(
            store.spark, rows, "layer string, shape array<int>, weights array<float>"
        ),
    )


def load_quality_model(store: TableStore, name: str) -> ByteNetwork:
    """Load a model saved by :func:`save_quality_model`."""
    rows = store.read(name).collect()
    return ByteNetwork(
        **{
            row.layer: np.array(row.weights, np.float32).reshape(row.shape)
            for row in rows
        }
    )


def quality_score(model: ByteNetwork) -> Column:
    """Return the probability that a row's ``text`` is high quality, rounded to six decimals. Nothing is shuffled.

    A null or empty text is scored as one chunk of padding, and a long text over all its chunks, in bounded memory.
    Identical texts get identical scores, and other columns are ignored.
    """

    @F.arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.probabilities(*flatten_bytes(texts)).round(6))

    return probability(sanitized_text())


def drop_low_quality(
    docs: DataFrame, model: ByteNetwork, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose :func:`quality_score` is at least ``threshold``, preserving all columns regardless of name."""
    scored = docs.select(pack_record(docs), quality_score(model).alias("score"))
    return unpack_record(scored.filter(F.col("score") >= threshold), {})
