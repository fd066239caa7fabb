"""Rank documents by the cross-entropy difference between a target and a background language model.

Implements Moore and Lewis (2010). Both models share the same vocabulary, n-gram order and smoothing, and background
counts are scaled to simulate a sample the size of the target corpus.
Neither model is collected to the driver; each bucket of documents looks up only the counts of its own n-grams.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import (
    BASE,
    mix_hash64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)
from tallyloom.llm.heaps import PartitionStats
from tallyloom.llm.slabs import MAX_FAN_OUT, SLAB_BYTES, KeyIndex, HashBuckets
from tallyloom.llm.tables import select_id_and_text
from tallyloom.llm.words import hash_whitespace_words
from tallyloom.operators.joins import skew_join

# Reserved keys that sort before all word hashes: two corpus totals, the document boundary and the unknown token.
TOKEN_TOTAL, VOCABULARY_TOTAL, BORDER, UNKNOWN = np.arange(4, dtype=np.uint64)
# Fixed-point scale. Each bucket containing a word contributes a fraction of it; these sum to the vocabulary size.
WHOLE_WORD = 1 << 26
TARGET, BACKGROUND = 0, 1
LOSSES_SCHEMA = "doc_id long, is_target boolean, n_words long, target_loss double, background_loss double"


@dataclass(frozen=True)
class NgramSettings:
    """Settings for both models: n-gram ``order``, minimum target count for vocabulary words, and smoothing.

    P(word | context) = (n-gram count + ``prior`` x P(word | shorter context)) / (context count + ``prior``), recursing
    down to unigrams with add-one smoothing. ``slab_bytes`` and ``fan_out`` do not affect the result.
    """

    order: int = 2
    min_count: int = 2
    prior: float = 1000.0
    slab_bytes: int = SLAB_BYTES
    fan_out: int = MAX_FAN_OUT


class _TokenStream:
    """A bucket's documents flattened into one stream of word hashes, with a boundary token after each document."""

    def __init__(self, slab: pa.Table):
        self.docs = slab.filter(pc.is_valid(slab["text"]))
        target_ids = slab["doc_id"].filter(pc.is_null(slab["text"])).combine_chunks()
        self.is_target = pc.is_in(self.docs["doc_id"], target_ids).to_numpy()
        words = hash_whitespace_words(self.docs["text"])
        self.stream = np.insert(words.hashes, words.offsets[1:], BORDER)
        self.offsets = lengths_to_offsets(np.diff(words.offsets) + 1)
        self.owner = offsets_to_parent_indices(self.offsets)
        self.words = KeyIndex(self.stream)

    def counts(self, key_index: KeyIndex) -> np.ndarray:
        """Count each key in target documents and in all documents. The index may span the stream multiple times."""
        in_target = np.resize(self.is_target[self.owner], len(key_index.order))
        return np.column_stack(
            [key_index.sum(in_target), np.diff(key_index.offsets).astype(np.uint64)]
        )

    def grams(
        self, word_totals: np.ndarray, settings: NgramSettings
    ) -> list[np.ndarray]:
        """For each order, hash the n-gram ending at each token. Out-of-vocabulary words map to ``UNKNOWN``."""
        in_vocab = self.words.spread(word_totals[:, TARGET] >= settings.min_count) | (
            self.stream == BORDER
        )
        ngrams = [np.where(in_vocab, self.stream, UNKNOWN)]
        start_context = np.array([BORDER])
        for _ in range(1, settings.order):
            ngrams.append(
                mix_hash64(self.previous(ngrams[-1], start_context) * BASE + ngrams[0])
            )
            start_context = mix_hash64(start_context * BASE + BORDER)
        return ngrams

    def previous(self, values: np.ndarray, fill_value: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def in_own_document(self, key_index: KeyIndex) -> np.ndarray:
        """For each occurrence, return the frequency of its key within the same document."""
        key_ids = key_index.spread(np.arange(len(key_index.keys), dtype=np.int32))[
            key_index.order
        ]
        run_lengths = np.diff(
            run_offsets(key_ids, self.owner.take(key_index.order, mode="wrap"))
        )
        term_counts = np.empty(len(key_ids), np.int32)
        term_counts[key_index.order] = np.repeat(run_lengths, run_lengths)
        return term_counts


def _count_words(slab: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    tokens = _TokenStream(slab)
    return tokens.words.keys, tokens.counts(tokens.words)


def _count_ngrams(
    slab: pa.Table, word_totals: np.ndarray, settings: NgramSettings
) -> tuple[np.ndarray, np.ndarray]:
    tokens = _TokenStream(slab)
    unigrams, *ngrams = tokens.grams(word_totals, settings)
    ngram_index = KeyIndex(np.concatenate(ngrams))
    in_target = tokens.is_target[tokens.owner]
    in_vocab = (word_totals[:, TARGET] >= settings.min_count) & (
        tokens.words.keys != BORDER
    )
    partial_vocab_size = round(
        (np.diff(tokens.words.offsets)[in_vocab] / word_totals[in_vocab, -1]).sum()
        * WHOLE_WORD
    )
    totals = {
        TOKEN_TOTAL: (in_target.sum(), len(unigrams)),
        VOCABULARY_TOTAL: (partial_vocab_size, partial_vocab_size),
        BORDER: (tokens.is_target.sum(), len(tokens.is_target)),
        UNKNOWN: (in_target[unigrams == UNKNOWN].sum(), (unigrams == UNKNOWN).sum()),
    }
    counts = np.vstack(
        [np.array(list(totals.values()), np.uint64), tokens.counts(ngram_index)]
    )
    return np.append(np.array(list(totals)), ngram_index.keys), counts


def _compute_losses(
    slab: pa.Table, word_totals: np.ndarray, totals: np.ndarray, settings: NgramSettings
) -> pa.Table:
    tokens = _TokenStream(slab)
    unigrams, *ngrams = tokens.grams(word_totals, settings)
    ngram_index = KeyIndex(np.concatenate(ngrams))
    lengths = np.diff(tokens.offsets)
    is_unknown = unigrams == UNKNOWN
    doc_unknown_counts = np.bincount(tokens.owner[is_unknown], minlength=len(lengths))[
        tokens.owner
    ]
    doc_word_counts = np.where(
        is_unknown, doc_unknown_counts, tokens.in_own_document(tokens.words)
    )
    doc_ngram_counts = tokens.in_own_document(ngram_index).reshape(
        len(ngrams), len(unigrams)
    )
    word_totals, totals = word_totals.reshape(-1, 2).astype(float), totals.astype(float)
    vocab_size = round(totals[VOCABULARY_TOTAL, TARGET] / WHOLE_WORD) + 2

    def compute_mean_loss(model: int, doc_in_corpus: np.ndarray) -> pa.Array:
        scale = totals[TOKEN_TOTAL, TARGET] / max(totals[TOKEN_TOTAL, model], 1)
        token_in_corpus = doc_in_corpus[tokens.owner]
        corpus_word_counts = np.where(
            is_unknown,
            totals[UNKNOWN, model],
            tokens.words.spread(word_totals[:, model]),
        )
        count = scale * (corpus_word_counts - token_in_corpus * doc_word_counts)
        prob = (count + 1) / (
            scale * (totals[TOKEN_TOTAL, model] - doc_in_corpus * lengths) + vocab_size
        )[tokens.owner]
        corpus_ngram_counts = ngram_index.spread(totals[UNKNOWN + 1 :, model]).reshape(
            doc_ngram_counts.shape
        )
        for ngram_count in scale * (
            corpus_ngram_counts - token_in_corpus * doc_ngram_counts
        ):
            context_count = tokens.previous(
                count, scale * (totals[BORDER, model] - doc_in_corpus)
            )
            prob = (ngram_count + settings.prior * prob) / (
                context_count + settings.prior
            )
            count = ngram_count
        return pa.array(
            -np.bincount(tokens.owner, np.log2(prob), len(lengths)) / lengths,
            pa.float64(),
            mask=lengths == 1,
        )

    losses = compute_mean_loss(TARGET, tokens.is_target), compute_mean_loss(
        BACKGROUND, np.ones(len(lengths), bool)
    )
    column_names = [field.split()[0] for field in LOSSES_SCHEMA.split(",")]
    return pa.table(
        [
            tokens.docs["doc_id"],
            pa.array(tokens.is_target, pa.bool_()),
            lengths - 1,
            *losses,
        ],
        column_names,
    )


def bucket_with_target_markers(
    docs: DataFrame, target: DataFrame, settings: NgramSettings
) -> HashBuckets:
    """Partition documents into evenly sized buckets, even with skewed ids, adding null-text marker rows for targets.

    Each marker hashes to the bucket for its id, which avoids joining the texts. Documents reassigned to another bucket
    to reduce skew get their own markers.
    """
    bucket_key = F.coalesce("doc_id", F.xxhash64("text"))
    stats = PartitionStats(
        select_id_and_text(docs).withColumn("draw", bucket_key), "text"
    )
    rebalanced = stats.spread(settings.slab_bytes)
    target_ids = (
        target.select(F.col("doc_id").cast("long").alias("doc_id"))
        .filter("doc_id IS NOT NULL")
        .distinct()
    )
    reassigned_markers = skew_join(
        rebalanced.redrawn.select("doc_id", "draw"), target_ids, ["doc_id"], "left_semi"
    )
    markers = target_ids.withColumn("draw", F.col("doc_id")).unionByName(
        reassigned_markers
    )
    docs_with_markers = rebalanced.rows.unionByName(markers, allowMissingColumns=True)
    return HashBuckets(
        docs_with_markers,
        F.col("draw"),
        stats.size,
        settings.slab_bytes,
        settings.fan_out,
    )


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``is_target``, ``n_words``, both losses (bits per token) and their ``difference``.

    The target model is trained on documents whose ``doc_id`` is in ``target`` and the background model on all
    documents, without pruning. Tokens are whitespace-delimited words plus an end-of-text token. Scoring is
    leave-one-out: a document's own counts are excluded, so target membership gives no advantage. A lower
    ``difference`` (target loss minus background loss) means the document is more similar to the target.

    Null, empty and whitespace-only texts have zero words and null losses; long texts are not truncated. A null id never
    matches the target. Duplicate rows are each counted and get the same score, while target ids are deduplicated. With
    an empty target, every difference is 0. Other columns are ignored, and empty input produces empty output.
    """
    if settings.order < 2 or settings.prior <= 0:
        raise ValueError("The order must be at least 2 and the prior positive.")
    buckets = bucket_with_target_markers(docs, target, settings)
    word_counts = buckets.count(_count_words)
    ngram_counts = buckets.count(partial(_count_ngrams, settings=settings), word_counts)
    losses = buckets.apply(
        partial(_compute_losses, settings=settings),
        LOSSES_SCHEMA,
        word_counts,
        ngram_counts,
    )
    return losses.withColumn(
        "difference", F.col("target_loss") - F.col("background_loss")
    )
