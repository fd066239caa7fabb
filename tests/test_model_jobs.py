"""Test jobs with no SQL equivalent using NumPy references, mathematical invariants or holdout accuracy."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from tallyloom.plans.audit.raw_tables import (
    column_cardinality_estimate,
    missing_value_audit,
)
from tallyloom.plans.health.patients import patient_age_summary
from tallyloom.plans.retail import regression
from tallyloom.plans.telecom.prediction import stratified_holdout
from tallyloom.plans.trips.usage import trips_duration_quantiles
from tallyloom.plans.workshop.cleaning import read_jobs
from tallyloom.plans.workshop.delays import ESTIMATES, repair_delay_model
from tallyloom.sources.tables import RAW_SCHEMAS, raw_path
from tests.by_hand import (
    area_under_curve,
    logistic_probabilities,
    r_squared,
)
from tests.support import assert_rows, data_folder, expected_frame

STORE_DAY_KEY = ["store", "sale_date", "units", "revenue"]


def assert_near_rank(values: pd.Series, estimate: float, quantile: float) -> None:
    tolerance = 0.0001 * len(values) + 1
    assert (values == estimate).any()
    assert (
        (values < estimate).sum() + 1 - tolerance
        <= quantile * len(values)
        <= (values <= estimate).sum() + tolerance
    )


def test_approximate_quantiles_are_within_rank_error(spark, awkward):
    ages = expected_frame(awkward, "patient_ages").age
    summary = patient_age_summary(spark, awkward).first()
    assert summary[:4] == pytest.approx(
        (len(ages), ages.min(), ages.max(), ages.mean())
    )
    assert_near_rank(ages, summary.median_age, 0.5)
    rides = expected_frame(awkward, "trips_clean").groupby("user_type").ride_minutes
    quartiles = trips_duration_quantiles(spark, awkward).collect()
    assert len(quartiles) == 3 * rides.ngroups
    for row in quartiles:
        assert_near_rank(
            rides.get_group(row.user_type), row.ride_minutes, row.percent_point / 100
        )


def test_missing_and_distinct_counts_match_pandas(spark, awkward):
    tables = {name: pd.read_parquet(raw_path(awkward, name)) for name in RAW_SCHEMAS}
    missing = [
        (name, c, len(df), n)
        for name, df in tables.items()
        for c, n in df.isna().sum().items()
        if n
    ]
    assert_rows(missing_value_audit(spark, awkward), missing)
    for row in column_cardinality_estimate(spark, awkward).collect():
        values = tables[row.table_name][row.column_name]
        assert row.value_count == values.count()
        assert abs(row.distinct_estimate - values.nunique()) <= np.ceil(
            0.05 * values.nunique()
        )


def test_stratified_holdout_takes_first_shuffled_rows_per_class(spark, awkward):
    rows = stratified_holdout(spark, awkward).toPandas().sort_values("shuffle_no")
    assert rows.shuffle_no.tolist() == list(range(1, len(rows) + 1))
    assert abs(rows.shuffle_no.corr(rows.customer_id.rank())) < 0.15
    for _, group in rows.groupby("churn"):
        assert (group.split == "test").tolist() == [
            n < 3 * len(group) // 10 for n in range(len(group))
        ]


class TestLinearModels:
    @pytest.fixture(scope="class")
    @staticmethod
    def rows(awkward):
        required_cols = [*regression.ROW_KEY, *regression.VARIABLES]
        days = pd.read_parquet(raw_path(awkward, "store_days")).dropna(
            subset=required_cols
        )
        keys = [
            f"42:{int(section)}:{day}"
            for section, day in zip(days.section_id, days.sale_date)
        ]
        return days.assign(
            intercept=1.0, draw=[hashlib.md5(key.encode()).hexdigest() for key in keys]
        )

    @staticmethod
    def solve(train, test, features, alpha=0):
        terms = [*features, "intercept"]
        design = np.vstack([train[terms], np.eye(len(terms))[:-1] * alpha**0.5])
        weights = np.linalg.lstsq(
            design, np.append(train.revenue, np.zeros(len(features)))
        )[0]
        return list(zip(terms, weights.tolist())), r_squared(
            test.revenue, test[terms] @ weights
        )

    def test_least_squares_and_ridge(self, spark, awkward, rows):
        train = rows[rows.draw >= "4ccd"]
        test = rows[rows.draw < "4ccd"]
        feature_sets = {"simple": ["units"], "multiple": regression.PREDICTORS}
        fits = {
            name: self.solve(train, test, features)
            for name, features in feature_sets.items()
        }
        expected = [
            (name, *term, r2) for name, (terms, r2) in fits.items() for term in terms
        ]
        assert_rows(
            regression.revenue_linear_fit(spark, awkward).drop("test_rmse"),
            expected,
            1e-7,
        )
        fits = {
            alpha: self.solve(train, test, regression.PREDICTORS, alpha)
            for alpha in regression.RIDGE_PENALTIES
        }
        expected = [
            (alpha, *term, r2) for alpha, (terms, r2) in fits.items() for term in terms
        ]
        assert_rows(regression.revenue_ridge_path(spark, awkward), expected, 1e-7)

    def test_lasso_satisfies_kkt_conditions(self, spark, awkward, rows):
        weights = pd.Series(dict(regression.revenue_lasso(spark, awkward).collect()))
        neg_gradients = (
            rows[weights.index].T
            @ (rows.revenue / 1000 - rows[weights.index] @ weights)
            / len(rows)
        )
        assert (
            neg_gradients.pop("intercept") == pytest.approx(0, abs=1e-9)
            and (weights == 0).any()
        )
        for name, neg_gradient in neg_gradients.items():
            assert neg_gradient == pytest.approx(
                0.3 * np.sign(weights[name]), abs=1e-6 if weights[name] else 0.3
            )

    def test_cross_validation(self, spark, awkward, rows):
        fold = rows.draw.map(lambda digest: int(digest[:8], 16) % 6 + 1)
        scores = [
            self.solve(rows[fold != n], rows[fold == n], regression.PREDICTORS)[1]
            for n in range(1, 7)
        ]
        summary = [
            np.mean(scores),
            np.std(scores),
            *np.quantile(scores, [0.025, 0.975]),
        ]
        expected = [
            (n, int((fold == n).sum()), score, *summary)
            for n, score in enumerate(scores, start=1)
        ]
        assert_rows(regression.revenue_cross_validation(spark, awkward), expected)


def test_delay_model_beats_random_baseline(spark, awkward):
    scored = repair_delay_model(spark, awkward).toPandas()
    clean_job_ids = expected_frame(awkward, "repair_jobs_clean").job_id
    holdout_ids = [
        job
        for job in clean_job_ids
        if hashlib.md5(f"42:{job}".encode()).hexdigest() < "3333"
    ]
    assert sorted(scored.job_id) == sorted(holdout_ids)
    assert (scored.predicted == (scored.probability > 0.25)).all()
    assert area_under_curve(scored.delayed, scored.probability) > 0.6


def test_delay_probabilities_match_newtons_method_on_standardised_features(spark):
    data_dir = data_folder("sf0.1")
    columns = [
        *ESTIMATES,
        "workshop",
        "brand",
        "towing_serial",
        "authorization_date",
        "scheduled_date",
        "delay_days",
    ]
    jobs = (
        read_jobs(spark, data_dir, None, columns)
        .toPandas()
        .set_index("job_id")
        .sort_index()
    )
    is_test = np.array(
        [hashlib.md5(f"42:{job}".encode()).hexdigest() < "3333" for job in jobs.index]
    )
    scheduled = pd.to_datetime(jobs.scheduled_date)
    authorised = pd.to_datetime(jobs.authorization_date)
    numeric = jobs[list(ESTIMATES)].assign(
        towed=jobs.towing_serial.notna(), waited=(scheduled - authorised).dt.days
    )
    categorical = jobs[["workshop", "brand"]].assign(month=scheduled.dt.month)
    matrix = numeric.join(
        pd.get_dummies(categorical, columns=categorical.columns, drop_first=True)
    ).astype(float)
    matrix = matrix.fillna(matrix[~is_test].mean()).loc[:, matrix[~is_test].std() > 0]
    matrix = (
        (matrix - matrix[~is_test].mean()) / matrix[~is_test].std(ddof=0)
    ).to_numpy()
    expected = logistic_probabilities(
        matrix[~is_test], (jobs.delay_days >= 1).to_numpy()[~is_test], matrix[is_test]
    )

    scored = repair_delay_model(spark, data_dir).toPandas().sort_values("job_id")
    assert scored.probability.to_numpy() == pytest.approx(expected, abs=1e-4)
    assert (
        len(scored) > 2000
        and area_under_curve(scored.delayed, scored.probability) >= 0.68
    )


@pytest.fixture(scope="module")
def training_vectors(awkward) -> pd.DataFrame:
    train_features = expected_frame(awkward, "bank_feature_matrix").query(
        "split == 'train'"
    )
    return train_features.pivot(
        index=["customer_id", "exited"], columns="feature", values="feature_value"
    )


@pytest.fixture(scope="module")
def retail_output(tmp_path_factory) -> str:
    """Return a shared output directory so all retail models reuse the stored mart and clusters."""
    return str(tmp_path_factory.mktemp("retail"))


@pytest.fixture(scope="module")
def known_days(small) -> pd.DataFrame:
    return (
        expected_frame(small, "retail_mart_build")
        .dropna(subset="store_id")
        .sort_values(STORE_DAY_KEY, ignore_index=True)
    )
