"""Test DataFrame operators against hand-computed results, pandas and built-in window functions."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyloom.operators import (
    aggregates,
    charts,
    cleaning,
    joins,
    periods,
    quality,
    quantiles,
    ranking,
    reshape,
)
from tallyloom.operators.ranking import Desc
from tests.support import assert_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed 8-partition DataFrame: a third of the rows have key 0 and value 0, and some keys are null."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 50 != 1, row_id % 997)
    return spark.range(24_000, numPartitions=8).withColumns(
        {"key": key, "value": F.coalesce(key * row_id % 1009, row_id)}
    )


def largest_partition_share(df) -> float:
    sizes = [
        row["count"]
        for row in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    right = spark.range(1000).select(
        (F.col("id") % 500).cast("int").alias("key"), F.col("id").alias("payload")
    )
    assert_rows(
        joins.skew_join(skewed, right, ["key"], how), skewed.join(right, "key", how)
    )


def test_salted_join_distributes_hot_key(spark, skewed, as_if_large):
    right = spark.range(997).toDF("key")
    assert largest_partition_share(skewed.join(right, "key")) > 1 / 3
    assert largest_partition_share(joins.skew_join(skewed, right, ["key"])) < 0.22


def test_small_file_over_row_limit_is_not_broadcast(
    spark, skewed, tmp_path, monkeypatch, capsys
):
    spark.range(997).toDF("key").write.parquet(f"{tmp_path}/keys")
    right = spark.read.parquet(f"{tmp_path}/keys")
    for max_rows, strategy in [(997, "BroadcastHashJoin"), (996, "SortMergeJoin")]:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_rows)
        joins.skew_join(skewed, right, ["key"], "left").explain()
        assert strategy in capsys.readouterr().out


def test_salted_join_distributes_hot_key_from_single_partition(
    spark, skewed, as_if_large
):
    colocated_df = skewed.repartition(3, F.col("key") + 1)
    assert (
        largest_partition_share(
            joins.skew_join(colocated_df, spark.range(997).toDF("key"), ["key"])
        )
        < 0.22
    )


@pytest.mark.parametrize(
    "stand_in", ["key", "key + 5 AS key"], ids=["right guess", "wrong guess"]
)
def test_join_chain_salted_once_matches_unsalted_joins(
    spark, skewed, as_if_large, stand_in
):
    first = spark.range(900).selectExpr("id AS key", "id % 7 AS kind")
    second = spark.range(0, 2000, 3).selectExpr(
        "id % 1000 AS key", "id % 7 AS kind", "id AS payload"
    )
    dimensions = [
        joins.Dimension("first", first, ["key"]),
        joins.Dimension("second", second, ["key", "kind"]),
    ]
    enriched = joins.enrich(
        skewed, dimensions, joins.SkewedKeys(skewed.selectExpr(stand_in))
    )
    assert_rows(
        enriched,
        skewed.join(first, "key", "left").join(second, ["key", "kind"], "left"),
    )


def test_many_to_many_join_distributes_hot_key(spark, as_if_large):
    left, right = (
        spark.range(300).select((F.col("id") < 5).alias("key"), F.col("id").alias(side))
        for side in "ab"
    )
    pairs = joins.many_to_many_join(left, right, ["key"], tile_rows=20)
    assert_rows(
        pairs.agg(F.count("*"), F.count_distinct("a", "b")),
        [(295**2 + 25, 295**2 + 25)],
    )
    assert largest_partition_share(pairs) < 0.22


def test_merge_suffixes_conflicting_columns_and_supports_null_safe_keys(table):
    left = table("id int, name string", [(1, "a"), (None, "b")])
    right = table("ref int, name string", [(1, "x"), (None, "y")])
    merged = joins.merge(left, right, {"id": "ref"})
    assert merged.columns == ["id", "name_left", "name_right"]
    assert_rows(merged, [(1, "a", "x")])
    assert_rows(
        joins.merge(left, right, {"id": "ref"}, null_safe=True),
        [(1, "a", "x"), (None, "b", "y")],
    )


def test_aligned_ratio(table):
    numer_df = table("k int, a int", [(1, 3), (2, 1), (3, 1)])
    denom_df = table("k int, b int", [(1, 4), (3, 0), (4, 2)])
    assert_rows(
        joins.aligned_ratio(numer_df, denom_df, ["k"], "a", "b").select("k", "ratio"),
        [(1, 0.75), (3, None)],
    )
    filled = joins.aligned_ratio(numer_df, denom_df, ["k"], "a", "b", missing=0.0)
    assert_rows(filled.select("k", "ratio"), [(1, 0.75), (2, 0.0), (3, None), (4, 0.0)])


@pytest.mark.parametrize("by", [[], ["key"]])
def test_row_numbers_and_running_totals_match_window_functions(skewed, as_if_large, by):
    order = [Desc("value"), "id"]
    partition_window = Window.partitionBy(*by)
    ordered_window = partition_window.orderBy(*ranking.sort_keys(order))
    numbered = skewed.select(
        "*", F.row_number().over(ordered_window), F.count("*").over(partition_window)
    )
    assert_rows(
        ranking.with_row_number(skewed, order, "place", by, size="size"), numbered
    )
    summed = skewed.select(
        "*", F.sum("id").over(ordered_window), F.sum("id").over(partition_window)
    )
    assert_rows(ranking.running_totals(skewed, order, {"id": "id"}, by), summed)
    assert largest_partition_share(ranking.sorted_blocks(skewed, order, by)) < 0.22


def test_top_k_limits_each_group_before_shuffle(skewed, capsys):
    ranking.top_k_per_group(skewed, ["key"], ["id"], 3).explain()
    assert "3, Partial" in capsys.readouterr().out


def test_head_and_tail_sort_nulls_last(table):
    df = table("x int", [(2,), (None,), (1,), (3,)])
    assert_rows(ranking.top_k_rows(df, ["x"], 2), [(1, 1), (2, 2)])
    assert_rows(
        ranking.top_k_rows(df, [Desc("x")], 2, from_end=True), [(1, 1), (None, 2)]
    )


def test_quantiles_and_describe_match_pandas(skewed, as_if_large):
    df = skewed.select(
        (F.col("id") % 2).alias("side"), "key", (F.col("value") + 1e9).alias("value")
    )
    pandas_groups = df.toPandas().groupby("side")
    summary = [
        (side, name, *rows[name].describe())
        for side, rows in pandas_groups
        for name in ("key", "value")
    ]
    assert_rows(
        quantiles.describe(df, ["key", "value"], ["side"]),
        [(*r[:2], int(r[2]), *r[3:]) for r in summary],
    )
    probabilities = {"lowest": 0.0, "odd": 0.377, "highest": 1.0}
    expected = [
        (side, "key", *rows["key"].quantile(list(probabilities.values())))
        for side, rows in pandas_groups
    ]
    assert_rows(quantiles.quantiles(df, ["key"], probabilities, ["side"]), expected)


def test_values_on_iqr_bounds_are_not_outliers(table):
    df = table(
        "x double",
        [
            (value,)
            for value in [-2.1, -2.0, 1.0, 1.0, 2.0, 3.0, 3.0, 6.0, 6.1, math.nan, None]
        ],
    )
    assert_rows(quantiles.box_stats(df, ["x"]), [("x", 1.0, 2.0, 3.0, -2.0, 6.0, 1, 1)])
    assert_rows(
        quality.iqr_outliers(df, ["x"]).where("size(outlying) > 0").select("x"),
        [(-2.1,), (6.1,)],
    )


def test_sigma_limits_apply_frequency_weights_and_include_constant_values(table):
    values = np.repeat([1.0, 2.0, 9.0], [5, 2, 1])
    limits = quality.sigma_limits(
        table("x double, n int", [(1.0, 5), (2.0, 2), (9.0, 1)]), "x", 2, weight="n"
    )
    assert_rows(
        limits,
        [
            tuple(
                float(values.mean() + z_score * values.std(ddof=1))
                for z_score in (-2, 2)
            )
        ],
    )
    constant = table("x double", [(22.1,)] * 7 + [(None,)])
    flagged = quality.flag_within(constant, "x", quality.sigma_limits(constant, "x"))
    assert_rows(flagged, [(22.1, True)] * 7 + [(None, False)])


def test_cleaning_steps(table):
    df = table(
        "Name string, x double", [("a", 1.0), ("b", math.nan), ("c", None), ("a", 5.0)]
    )
    assert cleaning.normalize_columns(df, {"x": "Y"}, lower=True).columns == [
        "name",
        "y",
    ]
    with pytest.raises(ValueError):
        cleaning.normalize_columns(df, {"x": "name"})
    assert_rows(cleaning.drop_missing(df), [("a", 1.0), ("a", 5.0)])
    assert_rows(
        cleaning.filter_range(df, {"x": (1, None)}, closed="right"), [("a", 5.0)]
    )
    assert [
        split_df.count() for split_df in cleaning.quarantine(df, F.col("x") < 2)
    ] == [1, 3]
    rules = [(F.col("Name") == "a", "Name", "b"), (F.col("Name") == "b", "x", 0.0)]
    assert_rows(cleaning.update_where(df, rules), [("b", 0.0)] * 3 + [("c", None)])
    recoded = cleaning.recode_from_table(
        df, "Name", table("old string, new string", [("a", "z")])
    )
    assert sorted(row.Name for row in recoded.collect()) == ["b", "c", "z", "z"]
    merged = cleaning.merge_rare_levels(df, "Name", 0.5, "other", fit_on=df)
    assert sorted(row.Name for row in merged.collect()) == ["a", "a", "other", "other"]


def test_reshaping(table, monkeypatch):
    pairs = table("a string, b int", [("x", 1), ("x", 1), ("y", 2), (None, 2)])
    assert_rows(
        reshape.crosstab(pairs, "a", "b"),
        [("x", 1, 2), ("x", 2, 0), ("y", 1, 0), ("y", 2, 1)],
    )
    grades = table("pupil string, maths int, art int", [("p", 10, 12), ("q", 14, None)])
    assert_rows(
        reshape.transpose(grades, "pupil", ["p", "q"], "subject"),
        [("maths", 10, 14), ("art", 12, None)],
    )
    monkeypatch.setattr(reshape, "COPIES_PER_BATCH", 3)
    repeated = reshape.repeat_rows(
        table("a string, n bigint", [("x", 7), ("y", 3), ("z", 1)]), "n"
    )
    assert_rows(repeated, [("x",)] * 7 + [("y",)] * 3 + [("z",)])


def test_crosstab_over_max_width_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(reshape, "MAX_TABLE_WIDTH", 3)
    with pytest.raises(Exception, match="too many to tabulate"):
        reshape.crosstab(
            spark.range(4).withColumn("other", -F.col("id")), "id", "other"
        ).collect()


def test_constant_columns_have_one_bin_and_null_correlation(table):
    df = table("flat double, rising double", [(0.1, float(n)) for n in range(7)])
    assert_rows(
        charts.histogram(df, ["flat"], 2),
        [("flat", 0, 0.1, 0.1, 0), ("flat", 1, 0.1, 0.1, 7)],
    )
    assert_rows(
        aggregates.correlation_matrix(df.repartition(3), ["flat", "rising"]),
        [("rising", "flat", 7, None)],
    )


def test_modes_keep_ties(table):
    df = table("x int", [(n,) for n in (1, 1, 2, 2, 3, None, None, None)])
    assert_rows(aggregates.modes(df, ["x"]), [("x", 1, 2), ("x", 2, 2)])


def test_pct_change_starts_at_zero_and_is_null_after_zero(table):
    df = table("year int, stores int", list(enumerate([12, 67, 0, 5])))
    growth_df = periods.pct_change(df, ["year"], {"growth": "stores"}).drop("stores")
    assert_rows(growth_df, [(0, 0.0), (1, 100 * 55 / 12), (2, -100.0), (3, None)])


def test_resample_matches_pandas(table):
    days = [
        datetime.date(2021, 12, 26),
        datetime.date(2021, 12, 27),
        datetime.date(2022, 3, 1),
    ]
    series = pd.Series([1, 2, 4], pd.to_datetime(days))
    rules = {"week": "W", "month": "ME", "year": "YE"}
    expected = [
        (freq, end.date(), n)
        for freq, rule in rules.items()
        for end, n in series.resample(rule).sum().items()
    ]
    df = table("day date, n bigint", [*zip(days, [1, 2, 4]), (None, 8)])
    assert_rows(periods.resample(df, "day", list(rules), {"n": "n"}), expected)
    with_gaps = periods.resample(df, "day", list(rules), {"n": "n"}, fill_gaps=False)
    assert_rows(with_gaps, [row for row in expected if row[2]])


def test_failed_quality_check_reports_violating_row(table):
    with pytest.raises(quality.DataQualityError, match="'x': -1"):
        quality.assert_no_violations(
            table("x int", [(1,), (-1,)]).where("x < 0"), "Negative"
        )


def test_distinct_estimates_do_not_depend_on_row_order_or_partitioning(spark):
    df = spark.range(60_000, numPartitions=1).selectExpr(
        "id", "id % 3000 AS few", "CAST(NULL AS string) AS nothing"
    )
    estimates = quality.cardinality_estimate(df).toArrow()
    assert estimates["distinct_estimate"].to_pylist() == pytest.approx(
        [60_000, 3000, 0], rel=0.03
    )
    for reordered_df in (df.sortWithinPartitions(F.desc("id")), df.repartition(7)):
        assert_rows(quality.cardinality_estimate(reordered_df), estimates)
