"""Test text statistics against a Python reference, and robust estimates against NumPy and injected outliers."""

import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.quality_rules import drop_outliers, evaluate_quality
from tallyloom.llm.queries import quality_outliers
from tallyloom.llm.robust_covariance import (
    chi_square_quantile,
    chi_square_cdf,
    fit_robust_covariance,
)
from tallyloom.llm.tables import read_corpus_table
from tallyloom.llm.text_statistics import text_statistics
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, prose, words
from tests.support import assert_rows


def reference_statistics(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    categories = [unicodedata.category(character) for character in "".join(tokens)]
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols, non_alpha = sum(map((text or "").count, "#*$%&|<>")), sum(
        cat[0] not in "LM" for cat in categories
    )
    dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len(categories),
        symbols,
        dup_lines,
        len(repeated),
        len(lines),
        categories.count("Lu"),
        non_alpha,
    )


def test_statistics_match_python_reference(documents):
    texts = [row[1] for row in EDGE_CASE_ROWS] + [
        "a a a",
        "a a a a",
        "a b c x a b\nc",
        "ab c d a bc d",
        "x\n\n\nx\nx \nx\r",
    ]
    stats_df = documents([*texts, "<a>|#"]).select(
        "doc_id", text_statistics(F.col("text")).alias("counts")
    )
    expected = [
        (doc_id, *reference_statistics(text))
        for doc_id, text in enumerate([*texts, "<a>|#"])
    ]
    assert_rows(stats_df.select("doc_id", "counts.*"), expected)


def test_chi_square_quantiles_match_published_tables():
    assert [
        chi_square_quantile(0.95, 1),
        chi_square_quantile(0.975, 7),
    ] == pytest.approx([3.841, 16.013], abs=1e-3)


def test_robust_covariance_matches_exact_c_steps_with_20_percent_outliers(
    table, as_if_large
):
    rng = np.random.default_rng(3)
    samples = {
        name: rng.normal(size=(1500, 3)) @ rng.normal(size=(3, 3)) + 5 * n
        for n, name in enumerate("ab")
    }
    for sample in samples.values():
        sample[:300] = rng.normal(25, 0.5, (300, 3))
    points = table(
        "scope string, point array<double>",
        [(name, row) for name in samples for row in samples[name]],
    )
    correction = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 3), 5)
    for scope, centre, precision, log_det in fit_robust_covariance(
        points, [0.1] * 3
    ).collect():
        sample = samples.pop(scope)
        subset = sample[300:]
        for _ in range(30):
            cov = correction * np.cov(subset.T, bias=True) + 0.01 * np.eye(3)
            centred = sample - subset.mean(axis=0)
            subset = sample[
                np.einsum(
                    "ij,jk,ik->i", centred, np.linalg.inv(cov), centred
                ).argsort()[:1125]
            ]
        assert centre == pytest.approx(subset.mean(axis=0), abs=0.03)
        assert log_det == pytest.approx(np.linalg.slogdet(cov)[1], abs=0.01)
        assert np.linalg.eigvals(
            np.reshape(precision, (3, 3)) @ cov
        ).real == pytest.approx([1] * 3, abs=0.05)
    assert not samples


def test_baseline_is_fitted_per_source_and_not_skewed_by_duplicates(table):
    def hashtag_text(seed):
        return " ".join(f"#{word}" for word in prose(seed).split(" "))

    rows = [(n, prose(n), "en", "books") for n in range(40)] + [
        (n, hashtag_text(n), "en", "tags") for n in range(40, 52)
    ]
    rows += [(n, hashtag_text(100), "en", "books") for n in range(100, 160)]
    rows += [
        (200, prose(200), "en", "rare"),
        (201, hashtag_text(201), "en", "rare"),
        (202, prose(202).upper(), "xx", None),
    ]
    valid_df = evaluate_quality(
        table(DOCUMENTS_SCHEMA, rows), support=0.6, min_group=10
    ).filter("kept")
    assert sorted(row.doc_id for row in valid_df.collect()) == [*range(52), 200]


def test_base_rules_at_threshold_boundaries(documents):
    repeated_words = words(1, 15) * 2
    texts = [
        words(2, 49),
        words(3, 50),
        repeated_words + words(4, 30),
        repeated_words + words(4, 29),
    ]
    quality_df = evaluate_quality(documents(map(" ".join, texts)))
    assert_rows(
        quality_df.select("doc_id", "base_failed", "kept"),
        [(n, n in (0, 3), n in (1, 2)) for n in range(4)],
    )


def test_drop_outliers_preserves_schema_on_edge_case_rows(odd):
    valid_df = drop_outliers(odd)
    assert valid_df.dtypes == odd.dtypes
    assert_rows(valid_df.select("doc_id"), zip([5, 6, 6, 7, None, -9]))


@pytest.mark.parametrize("texts", [[], [None, "short"]])
def test_handles_input_with_no_rows_to_fit(documents, texts):
    assert_rows(
        evaluate_quality(documents(texts)).select("kept", "distance"),
        [(False, None)] * len(texts),
    )


def test_outlier_flags_agree_with_quality_labels(spark, small):
    quality_df = quality_outliers(spark, small).filter("NOT base_failed")
    by_label = quality_df.join(
        read_corpus_table(spark, small, "labels"), "doc_id"
    ).groupBy("quality")
    pass_rates = dict(by_label.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
