"""Validate the hypothesis tests against reference formulas implemented in NumPy."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyloom.operators import hypothesis
from tallyloom.plans.bank import statistics
from tallyloom.plans.retail.statistics import store_revenue_target_test
from tallyloom.sources.tables import raw_path
from tests.support import assert_rows, expected_frame


def student_t_upper_tail(t: float, dof: float) -> float:
    """Compute the Student's t upper-tail probability by numerical integration over ``atan(t / sqrt(dof))``."""
    tail, domain = (
        np.linspace(start, math.pi / 2, 400_001)
        for start in (math.atan(t / dof**0.5), -math.pi / 2)
    )
    return np.trapezoid(np.cos(tail) ** (dof - 1), tail) / np.trapezoid(
        np.cos(domain) ** (dof - 1), domain
    )


def scaled(values: pd.Series) -> pd.Series:
    return (values - values.min()) / (values.max() - values.min())


def test_revenue_target(spark, awkward):
    revenue_by_store = expected_frame(awkward, "daily_revenue").groupby("store").revenue
    rows = store_revenue_target_test(spark, awkward).collect()
    assert len(rows) == revenue_by_store.ngroups
    for row in rows:
        revenue = revenue_by_store.get_group(row.store)
        statistic = (revenue.mean() - 34_000) / revenue.sem()
        expected = (len(revenue), revenue.std(), statistic)
        assert (row.day_count, row.std_revenue, row.statistic) == pytest.approx(
            expected
        )
        assert row.z_p_value == pytest.approx(NormalDist().cdf(-statistic), abs=1e-9)
        assert row.t_p_value == pytest.approx(
            student_t_upper_tail(statistic, len(revenue) - 1), abs=1e-8
        )
        assert row.reject == (row.t_p_value < 0.05)


def test_undefined_statistics_are_null(table):
    df = table("name string, x double", [("single", 1.0), *[("constant", 0.1)] * 7])
    result_df = hypothesis.one_sample_test(df.repartition(3), "x", 0, ["name"])
    expected = [("single", None, None, None, None), ("constant", 0.0, None, None, None)]
    assert_rows(
        result_df.select("name", "variance", "statistic", "t_p_value", "reject"),
        expected,
    )
    assert_rows(hypothesis.anova_oneway(df, "x", "name"), [(1, 6, None, None, None)])
    assert_rows(
        hypothesis.chi_square(df.withColumn("same", F.lit(1)), "name", "same"),
        [(8, 0.0, 0, 1.0, False)],
    )


def test_welch_t_test(spark, awkward):
    customers = (
        pd.read_parquet(raw_path(awkward, "bank_customers"))
        .dropna(subset="age")
        .groupby(["country", "gender"])
    )
    rows = statistics.age_gap_test(spark, awkward).collect()
    assert len(rows) == 3
    for row in rows:
        men, women = (
            customers.get_group((row.country, gender)).age
            for gender in ("Male", "Female")
        )
        squared_std_error = men.sem() ** 2 + women.sem() ** 2
        statistic = (men.mean() - women.mean()) / squared_std_error**0.5
        dof = squared_std_error**2 / sum(
            ages.sem() ** 4 / (len(ages) - 1) for ages in (men, women)
        )
        expected = (
            len(men),
            len(women),
            statistic,
            dof,
            2 * student_t_upper_tail(abs(statistic), dof),
        )
        assert (
            row.men,
            row.women,
            row.statistic,
            row.dof,
            row.t_p_value,
        ) == pytest.approx(expected)


def test_pooled_t_test(spark, awkward):
    customers = expected_frame(awkward, "complete_customers")
    rows = statistics.bank_pooled_t_test(spark, awkward).collect()
    assert len(rows) == 2
    for row in rows:
        first = scaled(customers[row.first_column])
        second = scaled(customers[row.second_column])
        n = len(customers)
        statistic = (first.mean() - second.mean()) / (
            (first.var() + second.var()) / n
        ) ** 0.5
        expected = (
            n,
            statistic,
            2 * n - 2,
            2 * student_t_upper_tail(abs(statistic), 2 * n - 2),
        )
        assert (row.row_count, row.statistic, row.dof, row.p_value) == pytest.approx(
            expected
        )


def test_anova(spark, awkward):
    customers = expected_frame(awkward, "complete_customers")
    samples = {
        "scaled_columns": [
            scaled(customers[name])
            for name in ("credit_score", "salary", "tenure", "num_products")
        ],
        "credit_score_by_card_type": [
            scores for _, scores in customers.groupby("card_type").credit_score
        ],
    }
    expected = []
    for name, groups in samples.items():
        values = pd.concat(groups)
        ss_within = sum(group.var(ddof=0) * len(group) for group in groups)
        dofs = len(groups) - 1, len(values) - len(groups)
        ss_between = values.var(ddof=0) * len(values) - ss_within
        expected.append(
            (name, *dofs, float(ss_between / dofs[0] / (ss_within / dofs[1])))
        )
    assert_rows(
        statistics.bank_anova(spark, awkward).drop("p_value", "reject"), expected
    )


def test_chi_square_includes_empty_cells(spark, awkward, as_if_large):
    customers = expected_frame(awkward, "complete_customers").assign(
        is_platinum=lambda df: df.card_type == "PLATINUM"
    )
    expected = []
    for first_col, second_col in statistics.INDEPENDENCE_TEST_PAIRS:
        observed = pd.crosstab(customers[first_col], customers[second_col]).to_numpy()
        expected_counts = (
            np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        )
        dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
        deviation = np.maximum(np.abs(observed - expected_counts) - 0.5 * (dof == 1), 0)
        expected.append(
            (
                first_col,
                second_col,
                len(customers),
                float((deviation**2 / expected_counts).sum()),
                dof,
            )
        )
    assert_rows(
        statistics.bank_chi_square(spark, awkward).drop("p_value", "reject"), expected
    )


def test_shapiro_wilk_on_a_published_sample(table):
    """Check W = 0.94756 and p = 0.1229 for the fuel consumption of the 32 cars in Henderson and Velleman (1981)."""
    sample = """21.0 21.0 22.8 21.4 18.7 18.1 14.3 24.4 22.8 19.2 17.8 16.4 17.3 15.2 10.4 10.4
        14.7 32.4 30.4 33.9 21.5 15.5 15.2 13.3 19.2 27.3 26.0 30.4 15.8 19.7 15.0 21.4""".split()
    variants = {
        "published": [*map(float, sample), math.nan, math.inf, None],
        "shifted": [3 * float(value) + 1e6 for value in sample],
        "short": [float(value) for value in sample[:11]],
        "constant": [0.1] * 20,
        "missing": [None, math.nan],
    }
    df = table(
        "name string, v double",
        [(name, value) for name, values in variants.items() for value in values],
    )
    expected = [(name, 32, 0.94756, 0.1229, False) for name in ("published", "shifted")]
    expected += [
        ("short", 11, None, None, None),
        ("constant", 20, None, None, None),
        ("missing", 0, None, None, None),
    ]
    assert_rows(hypothesis.shapiro_wilk(df, "v", ["name"]), expected, tolerance=5e-5)


def test_normality_is_rejected_for_skewed_columns(spark, awkward, as_if_large):
    results = {
        row.column_name: row
        for row in statistics.bank_normality_test(spark, awkward).collect()
    }
    assert results["balance"].reject and results["num_products"].reject
    assert (
        results["balance"].statistic
        < 0.9
        < 0.98
        < results["credit_score"].statistic
        < 1
    )
