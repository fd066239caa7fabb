"""Test the distributed n-gram models against in-memory reference models rebuilt for each document."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from tallyloom.llm.cross_entropy import (
    NgramSettings,
    cross_entropy_difference,
    bucket_with_target_markers,
)
from tallyloom.llm.tables import read_corpus_table
from tests.by_hand import area_under_curve
from tests.llm.corpus import EDGE_CASE_ROWS, prose
from tests.support import assert_rows


def reference_losses(rows, target_ids, settings):
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", row[1] or "") for row in rows]
    corpora = [
        [n for n, row in enumerate(rows) if row[0] in target_ids],
        range(len(rows)),
    ]
    word_counts = Counter(word for n in corpora[0] for word in tokens[n])
    vocabulary = {
        word for word, count in word_counts.items() if count >= settings.min_count
    }
    order = settings.order
    sequences = [
        [" "] * (order - 1) + [w if w in vocabulary else "" for w in doc] + [" "]
        for doc in tokens
    ]
    ngrams = [
        [tuple(sequence[n : n + order]) for n in range(len(sequence) - order + 1)]
        for sequence in sequences
    ]

    def compute_loss(held_out, corpus):
        scale = sum(len(ngrams[n]) for n in corpora[0]) / max(
            sum(len(ngrams[n]) for n in corpus), 1
        )
        counts = Counter(
            ngram[start:]
            for n in corpus
            if n != held_out
            for ngram in ngrams[n]
            for start in range(order)
        )
        context_counts = Counter(ngram[:-1] for ngram in counts.elements())
        bits = 0
        for ngram in ngrams[held_out]:
            probability = (scale * counts[ngram[-1:]] + 1) / (
                scale * context_counts[()] + len(vocabulary) + 2
            )
            for size in range(2, order + 1):
                smoothed_count = (
                    scale * counts[ngram[-size:]] + settings.prior * probability
                )
                probability = smoothed_count / (
                    scale * context_counts[ngram[-size:-1]] + settings.prior
                )
            bits -= math.log2(probability)
        return bits / len(ngrams[held_out]) if tokens[held_out] else None

    return [
        (
            row[0],
            row[0] in target_ids,
            len(tokens[n]),
            *[compute_loss(n, c) for c in corpora],
        )
        for n, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    "settings", [NgramSettings(), NgramSettings(3, 3, 2.0, slab_bytes=2000, fan_out=3)]
)
def test_losses_match_leave_one_out_reference_with_one_or_three_shuffle_rounds(
    documents, table, settings
):
    texts = [prose(n % 25, 10 + 4 * (n % 25)) for n in range(40)] + [
        "ba " * 200,
        None,
        "ba",
        "unheard of",
    ]
    target_ids = {*range(0, 44, 3), 41, 900, 901, 902}
    result_df = cross_entropy_difference(
        documents(texts), table("doc_id long", zip(target_ids)), settings
    )
    assert_rows(
        result_df.drop("difference"),
        reference_losses(list(enumerate(texts)), target_ids, settings),
    )


def test_handles_edge_case_rows(odd, table):
    result_df = cross_entropy_difference(
        odd, table("doc_id long", zip([1, 5, 5, 6, None]))
    )
    assert_rows(
        result_df.drop("difference"),
        reference_losses(EDGE_CASE_ROWS, {1, 5, 6}, NgramSettings()),
    )


def test_skewed_ids_are_split_across_buckets_without_changing_scores(
    table, as_if_large
):
    rows = [(7, prose(n % 20, 12)) for n in range(60)] + [(None, prose(3, 12))] * 60
    rows += [(n, prose(n, 12)) for n in range(10, 70)]
    docs_df = table("doc_id long, text string", rows)
    target_df = table("doc_id long", zip([7, 11]))
    settings = NgramSettings(slab_bytes=2000)
    bucket_sizes_df = bucket_with_target_markers(docs_df, target_df, settings).apply(
        lambda bucket: pa.table({"texts": [len(bucket["text"].drop_null())]}),
        "texts long",
    )
    bucket_sizes = [row.texts for row in bucket_sizes_df.collect()]
    assert sum(bucket_sizes) == len(rows) and max(bucket_sizes) < 25
    result_df = cross_entropy_difference(docs_df, target_df, settings)
    assert_rows(result_df.drop("difference"), reference_losses(rows, {7, 11}, settings))


def test_handles_empty_input(documents):
    assert cross_entropy_difference(documents([]), documents(["target"])).isEmpty()
    no_target_df = cross_entropy_difference(
        documents([prose(1), prose(2)]), documents([])
    )
    assert_rows(no_target_df.select("difference"), [(0.0,)] * 2)


def test_held_out_high_quality_documents_rank_first(spark, small):
    labels_df = read_corpus_table(spark, small, "labels")
    target_df = labels_df.where("quality = 1 AND doc_id % 2 = 0")
    scores_df = cross_entropy_difference(
        read_corpus_table(spark, small, "documents"), target_df
    )
    held_out = scores_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert area_under_curve(held_out.quality, -held_out.difference) > 0.8
