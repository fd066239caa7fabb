"""Test near-duplicate clustering against all-pairs weighted Jaccard, and its individual steps against brute force."""

import math
import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tallyloom.llm.components import connected_components
from tallyloom.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tallyloom.llm.queries import near_duplicates
from tallyloom.llm.tables import read_corpus_table
from tallyloom.llm.weighted_sampling import WeightedMinHashSampler
from tallyloom.ml.models import fit_logistic
from tests.llm.corpus import prose, words
from tests.support import assert_rows


def connected_component_ids(nodes, edges):
    component_ids = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        component_ids = {
            node: low if component == high else component
            for node, component in component_ids.items()
        }
    return component_ids


def reference_clusters(texts, threshold=0.8):
    tokens = {text: re.findall(r"[^\W_]+", text.lower()) for text in texts}
    counts = {
        text: Counter(tuple(w[n : n + 5]) for n in range(max(len(w) - 4, 1)))
        for text, w in tokens.items()
    }
    doc_freq = Counter(
        shingle for term_freq in counts.values() for shingle in term_freq
    )
    idf = {
        shingle: 1 + math.log((1 + len(counts)) / (1 + count))
        for shingle, count in doc_freq.items()
    }

    def compute_weights(term_freq):
        sorted_idf = sorted(idf[shingle] for shingle in term_freq.elements())
        size = threshold * term_freq.total()
        trimmed_mean_idf = (
            sum(
                value * min(max(size - rank, 0), 1)
                for rank, value in enumerate(sorted_idf)
            )
            / size
        )
        return {
            shingle: n * min(idf[shingle] / trimmed_mean_idf, 1)
            for shingle, n in term_freq.items()
        }

    weights = {text: compute_weights(term_freq) for text, term_freq in counts.items()}

    def is_near_duplicate(left, right):
        overlap = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        return (
            overlap
            and overlap / (sum(left.values()) + sum(right.values()) - overlap)
            >= threshold
        )

    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if is_near_duplicate(weights[texts[a]], weights[texts[b]])
    ]
    return connected_component_ids(range(len(texts)), edges)


def apply_random_edits(tokens, rng, num_edits):
    tokens = list(tokens)
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"new{rng.random()}".replace(".", "")
    return tokens


@pytest.mark.parametrize("size", [5, 300, 3000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedMinHashSampler(2000, seed=1)
    features = rng.integers(2**64, size=size, dtype=np.uint64)
    left = rng.uniform(1, 20, size)
    right = left * rng.uniform(0.3, 2, size)
    collision_rate = np.mean(
        sampler.signature(features, left) == sampler.signature(features, right)
    )
    assert collision_rate == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.04
    )


def test_connected_components_handles_paths_stars_and_duplicate_edges(table):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *pairwise(path),
        *pairwise(range(50, 70)),
        *((300, n) for n in range(100, 300)),
        (7, 7),
        (301, 300),
    ] * 2
    expected = connected_component_ids({node for edge in edges for node in edge}, edges)
    assert_rows(
        connected_components(table("a long, b long", edges)),
        [p for p in expected.items() if p[0] != p[1]],
    )


def test_models_remain_serialisable_after_connected_components(table):
    # A model's summary references the session, which is no longer serialisable once it has observed query metrics.
    connected_components(table("a long, b long", [(1, 2)]))
    df = table("label int, features array<double>", [(0, [0.0]), (1, [1.0])])
    assert_rows(
        fit_logistic(df, df.label == 1, 1).classify(df).select("label", "predicted"),
        [(0, 0), (1, 1)],
    )


@pytest.mark.parametrize(
    "near",
    [SimilaritySettings(), SimilaritySettings(slab_bytes=20_000, strip_shingles=900)],
)
def test_clusters_match_reference_with_chains_large_clusters_and_boilerplate(
    documents, near
):
    rng, chain = random.Random(2), [words(1, 200)]
    for _ in range(7):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    variants = [
        apply_random_edits(words(2, 200), rng, rng.randint(0, 4)) for _ in range(50)
    ]
    pairs = [
        doc
        for n in range(10, 25)
        for doc in (words(n, 150), apply_random_edits(words(n, 150), rng, n % 6))
    ]
    templated = [words(3, 150) + words(n, 15) for n in range(30, 60)]
    texts = (
        [" ".join(doc) for doc in chain + variants + pairs + templated]
        + [prose(4)] * 60
        + [prose(4).upper()]
    )
    rng.shuffle(texts)
    expected = reference_clusters(texts)
    assert len(set(expected.values())) == 24
    clusters_df = near_duplicate_classes(documents(texts), near)
    assert_rows(
        clusters_df,
        [
            (doc_id, cluster_id, doc_id == cluster_id)
            for doc_id, cluster_id in expected.items()
        ],
    )


@pytest.mark.parametrize("copies", [2, 400])
def test_finds_near_duplicates_regardless_of_cluster_size(documents, copies):
    # Synthetic data: copies of one text with two words replaced in each, plus unrelated texts.
    rng = random.Random(3)
    texts = [
        " ".join(apply_random_edits(words(1, 200), rng, 2)) for _ in range(copies)
    ] + [prose(n) for n in range(10, 60)]
    clusters_df = near_duplicate_classes(
        documents(texts), SimilaritySettings(strip_shingles=20_000)
    ).select("doc_id", "class_id")
    assert_rows(
        clusters_df,
        [(doc_id, 0 if doc_id < copies else doc_id) for doc_id in range(len(texts))],
    )


def test_shared_footer_causes_no_false_positives_or_negatives(documents):
    # Synthetic data: the last text is the first without its footer, which makes up a quarter of its words.
    texts = [" ".join(words(n, 90) + words(3, 30)) for n in range(10, 110)] + [
        " ".join(words(10, 90))
    ]
    clusters_df = near_duplicate_classes(documents(texts)).select("doc_id", "class_id")
    assert_rows(clusters_df, [(doc_id, doc_id % 100) for doc_id in range(101)])


def test_finds_match_when_first_bucket_member_is_dissimilar(documents):
    # At this threshold the first text has no near duplicate, but is almost surely first in the only LSH band's bucket.
    base = words(1, 4000)
    texts = [
        " ".join(tokens)
        for tokens in (base + words(2, 30), base + ["one"], base + ["other"])
    ]
    clusters_df = near_duplicate_classes(
        documents([*texts, " ".join(words(2, 30))]), SimilaritySettings(0.995, 5, 1, 1)
    )
    assert_rows(
        clusters_df.select("doc_id", "class_id"), [(0, 0), (1, 1), (2, 1), (3, 3)]
    )


def test_handles_short_and_punctuation_only_texts(documents):
    clusters_df = near_duplicate_classes(
        documents(["Two words", "two, WORDS!", "two", "?!", "...", "?!"])
    )
    assert_rows(clusters_df.select("doc_id", "class_id"), enumerate([0, 0, 2, 3, 4, 3]))


def test_handles_edge_case_rows(odd, as_if_large):
    singletons = [
        (doc_id, doc_id) for doc_id in (3, 4, 5, None, None, -9, 10, 11, 2**62)
    ]
    clusters_df = near_duplicate_classes(odd).select("doc_id", "class_id")
    assert_rows(clusters_df, [(1, 1), (2, 1), (6, 6), (6, 6), (7, 6), *singletons])
    deduped_df = drop_near_duplicates(odd)
    assert deduped_df.dtypes == odd.dtypes
    assert_rows(
        deduped_df.select("doc_id"), zip([1, 6, *[doc_id for doc_id, _ in singletons]])
    )


def test_drops_duplicate_but_keeps_distinct_texts_with_same_id(table):
    rows = [(1, prose(1)), (2, prose(1)), (2, prose(2)), (2, prose(2)), (2, prose(3))]
    assert_rows(
        drop_near_duplicates(table("doc_id int, text string", rows)),
        [rows[0], rows[2], rows[4]],
    )


def test_skewed_id_is_spread_across_partitions(table, as_if_large):
    rows = [(7 if index % 2 else index, prose(index, 20)) for index in range(400)]
    deduped_df = drop_near_duplicates(
        table("doc_id long, text string", rows + [rows[0]] * 200)
    )
    assert_rows(deduped_df, rows)
    partition_sizes = Counter(
        partition
        for partition, in deduped_df.selectExpr("spark_partition_id()").collect()
    )
    assert max(partition_sizes.values()) < 120


def test_handles_empty_input(documents):
    assert near_duplicate_classes(documents([])).isEmpty()


def test_report_matches_all_pairs_reference(spark, tiny):
    texts = [
        row.text
        for row in read_corpus_table(spark, tiny, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    assert_rows(
        near_duplicates(spark, tiny).select("doc_id", "class_id"),
        reference_clusters(texts).items(),
    )
