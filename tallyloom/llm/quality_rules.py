"""Filter out documents whose text statistics are outliers for their language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_distance,
)
from tallyloom.llm.tables import pack_record, unpack_record
from tallyloom.llm.text_statistics import text_statistics
from tallyloom.operators.joins import with_aggregates, skew_join
from tallyloom.runtime import materialize, with_size_estimate

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
# Feature expressions, log- or arcsine-transformed to be closer to normal, mapped to their minimum standard deviations.
# Without this floor, a single symbol would give an infinite distance in a source that has none.
FEATURE_STDDEV_FLOORS = {
    "ln(word_chars / n_words)": 0.08,
    "ln(n_words / n_lines)": 0.6,
    "asin(sqrt(n_symbols / word_chars))": 0.035,
    "asin(sqrt(n_upper / word_chars))": 0.06,
    "asin(sqrt(n_non_letters / word_chars))": 0.07,
    "asin(sqrt(n_dup_lines / n_lines))": 0.16,
    "asin(sqrt(n_repeat_words / n_words))": 0.16,
}


def _scope_key(*columns: str) -> Column:
    """Build a null-safe grouping key from the given columns."""
    return F.to_json(F.array(*columns).cast("array<string>"))


def _estimates_by_group(rows: DataFrame, support: float, min_group: int) -> DataFrame:
    """Fit a robust covariance per language and source, on the narrowest scope with ``min_group`` distinct points."""
    points = materialize(
        rows.filter(~F.col("base_failed")).select("lang", "source", "point").distinct()
    )
    scopes = group_key, lang_key, corpus_key = (
        _scope_key("lang", "source"),
        _scope_key("lang"),
        _scope_key(),
    )
    sizes = with_aggregates(
        points.groupBy("lang", "source").count(),
        {"in_language": F.sum("count")},
        ["lang"],
    )
    scope = (
        F.when(F.col("count") >= min_group, group_key)
        .when(F.col("in_language") >= min_group, lang_key)
        .otherwise(corpus_key)
    )
    groups = materialize(sizes.select(group_key.alias("group"), scope.alias("scope")))

    scoped = points.select(F.explode(F.array(*scopes)).alias("scope"), "point")
    training_points = materialize(
        skew_join(
            scoped,
            with_size_estimate(groups.select("scope").distinct()),
            ["scope"],
            "left_semi",
        )
    )
    return materialize(
        skew_join(
            groups,
            fit_robust_covariance(
                training_points, list(FEATURE_STDDEV_FLOORS.values()), support
            ),
            ["scope"],
        )
    )


def _with_quality_flags(
    docs: DataFrame,
    passthrough_col: Column,
    confidence: float,
    support: float,
    min_group: int,
) -> DataFrame:
    keys = [F.col(name).cast("string").alias(name) for name in ("lang", "source")]
    text_stats = materialize(
        docs.select(
            passthrough_col,
            *keys,
            text_statistics(F.col("text").cast("string")).alias("counts"),
        )
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    features = F.when(~base_failed, F.array(*map(F.expr, FEATURE_STDDEV_FLOORS)))
    rows = (
        text_stats.select("*", "counts.*")
        .drop("counts")
        .withColumns({"base_failed": base_failed, "point": features})
    )

    estimates = _estimates_by_group(rows, support, min_group)
    with_estimates = skew_join(
        rows.withColumn("group", _scope_key("lang", "source")),
        estimates,
        ["group"],
        "left",
    )
    max_distance = chi_square_quantile(confidence, len(FEATURE_STDDEV_FLOORS)) ** 0.5
    with_distance = with_estimates.withColumn(
        "distance",
        F.when(~base_failed, F.sqrt(squared_distance(len(FEATURE_STDDEV_FLOORS)))),
    )
    flagged = with_distance.withColumn(
        "kept", ~base_failed & (F.col("distance") <= max_distance)
    )
    return flagged.select(
        *rows.drop("lang", "source", "point").columns, "kept", "distance"
    )


def evaluate_quality(
    docs: DataFrame,
    confidence: float = 0.9999,
    support: float = 0.75,
    min_group: int = 70,
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`text_statistics`, ``base_failed``, ``kept`` and Mahalanobis ``distance``.

    A document fails the base rules if it has fewer than 50 words, or more than half of them in repeated windows; its
    distance is then null. The rest are used to fit a minimum covariance determinant estimate per ``lang`` and
    ``source``, based on their most concentrated ``support`` fraction. A document is kept if its squared distance is
    within the chi-square quantile at ``confidence``. Feature vectors are deduplicated, so duplicates cannot dominate
    the estimate. A group with fewer than ``min_group`` distinct vectors falls back to its language, then to the corpus.

    Null and empty texts have no words and fail. A long text is never rejected for length alone. A null language or
    source is treated as a distinct value. Ids are passed through and may be null; duplicate rows get the same result.
    Other columns are ignored, and empty input produces empty output. Texts are read once and never shuffled.
    """
    return _with_quality_flags(docs, F.col("doc_id"), confidence, support, min_group)


def drop_outliers(
    docs: DataFrame,
    confidence: float = 0.9999,
    support: float = 0.75,
    min_group: int = 70,
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` keeps, preserving all columns regardless of name."""
    return unpack_record(
        _with_quality_flags(
            docs, pack_record(docs), confidence, support, min_group
        ).filter("kept"),
        {},
    )
