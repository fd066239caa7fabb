"""Validate reports by recomputing them with pandas and NumPy from the raw or cleaned tables."""

import inspect

import numpy as np
import pandas as pd
import pytest

from tallyloom.operators.quality import (
    COPIES,
    IS_TIDY,
    duplicate_summary_from_counts,
    duplicate_summary,
    distinct_raw_and_normalized_rows,
)
from tallyloom.plans.catalogue import jobs
from tallyloom.plans.retail.sheets import SHEET_TABLES, STORE_MEASURES
from tallyloom.plans.workshop.cleaning import AMOUNTS
from tallyloom.runtime import run_concurrently
from tallyloom.sources.store import TableStore
from tallyloom.sources.tables import RAW_SCHEMAS, raw_path
from tests.support import assert_rows

CLEANING_JOBS = [
    "retail_mart_build",
    "repair_jobs_clean",
    "trips_clean",
    "telecom_intake",
]
REPORT_JOBS = """
    missing_value_audit patient_quarter_scores repair_describe repair_estimate_outliers repair_numeric_histograms
    repair_year_comparison retail_above_average_stores retail_attribute_leaderboards retail_daily_price_changes
    retail_peak_days retail_price_change_histogram retail_yearly_operations sheet_whitespace_audit store_day_pca_map
    store_event_effects store_price_movements telecom_correlations trips_renamed_stations trips_rider_boxes
    trips_rider_mix
""".split()


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> TableStore:
    return TableStore(spark, str(tmp_path_factory.mktemp("reports")))


@pytest.fixture(scope="module")
def made(spark, small, store) -> dict[str, pd.DataFrame]:
    registry, results = jobs(), {}

    def run_job(name: str) -> pd.DataFrame:
        output_args = [store.root] * (
            "output" in inspect.signature(registry[name]).parameters
        )
        return registry[name](spark, small, *output_args).toPandas()

    for names in (CLEANING_JOBS, REPORT_JOBS):
        results.update(zip(names, run_concurrently(spark, run_job, names)))
    return results


@pytest.fixture(scope="module")
def raw(small) -> dict[str, pd.DataFrame]:
    return {name: pd.read_parquet(raw_path(small, name)) for name in RAW_SCHEMAS}


@pytest.fixture
def mart(made) -> pd.DataFrame:
    return made["retail_mart_build"]


def assert_histogram(report, measure, count_col, values, bins, weights=None):
    actual = report[report.measure == measure].sort_values("bin")
    edges = np.linspace(values.min(), values.max(), bins + 1)
    # A value on a bin edge belongs to the upper bin, even if floating-point error rounds the edge up.
    bin_indices = np.digitize(values, edges[1:-1] - 1e-9 * (edges[1] - edges[0]))
    assert (
        actual[count_col].tolist() == np.bincount(bin_indices, weights, bins).tolist()
    )
    assert actual.lower_edge.tolist() == pytest.approx(edges[:-1])


def test_single_aggregation_returns_duplicate_counts_and_normalized_rows(table):
    rows = [
        ("a", 1.0),
        ("a", 1.0),
        (" a", 1.0),
        ("b ", 2.0),
        ("b ", 2.0),
        (None, np.nan),
        (None, None),
    ]
    df = table("name string, amount double", rows)
    counts_df = distinct_raw_and_normalized_rows(df)
    expected = [
        ("a", 2, True),
        (" a", 1, False),
        ("b ", 2, False),
        ("b", 0, True),
        (None, 2, True),
    ]
    assert_rows(counts_df.select("name", COPIES, IS_TIDY), expected)
    for summary in (duplicate_summary_from_counts(counts_df), duplicate_summary(df)):
        assert_rows(summary, [(7, 3, 3, 2, 2)])


def test_mart_reports_source_duplicates(made, raw, store):
    sheets = zip(("sales", "stores", "events", "holidays"), map(raw.get, SHEET_TABLES))
    expected = [
        (name, len(df), int(df.duplicated().sum()), len(df) - len(df.dropna()))
        for name, df in sheets
    ]
    report = store.read("source_duplicates")
    assert_rows(
        report.select("sheet", "row_count", "duplicate_rows", "incomplete_rows"),
        expected,
    )


def test_peak_days(made, mart):
    scopes = {"all": mart, "no_december": mart[mart.sale_month != 12]}
    assert len(made["retail_peak_days"]) == 40
    for (measure, scope), actual in (
        made["retail_peak_days"].sort_values("place").groupby(["measure", "scope"])
    ):
        top = scopes[scope].groupby("sale_date")[measure].sum().nlargest(10)
        assert (
            actual.sale_date.tolist() == top.index.tolist()
            and actual.total.tolist() == pytest.approx(top.tolist())
        )


def test_above_average_stores(made, mart):
    means = mart.groupby(["store", "sale_date"]).revenue.sum().groupby("store").mean()
    actual = made["retail_above_average_stores"].set_index("store").mean_revenue
    assert actual.to_dict() == pytest.approx(means[means >= means.mean()].to_dict())


def test_attribute_leaderboards(made, mart):
    stores = mart.groupby("store")[list(STORE_MEASURES)].max()
    stores["recorded_productivity"] = stores.productivity.replace(0, np.nan)
    leaderboards = (
        made["retail_attribute_leaderboards"]
        .sort_values("place")
        .groupby(["measure", "side"])
        .measure_value
    )
    for measure, values in stores.items():
        assert (
            leaderboards.get_group((measure, "top")).tolist()
            == values.dropna().nlargest(10).tolist()
        )
        assert (
            leaderboards.get_group((measure, "bottom")).tolist()
            == values.dropna().nsmallest(10).tolist()
        )


@pytest.mark.parametrize(
    ("change", "products"), [("price_rise", "skus_up"), ("price_fall", "skus_down")]
)
def test_price_histograms(made, mart, change, products):
    assert_histogram(
        made["retail_price_change_histogram"],
        change,
        "products",
        mart[change],
        50,
        mart[products],
    )
    assert_histogram(
        made["retail_daily_price_changes"],
        change,
        "days",
        mart.groupby("sale_date")[change].mean(),
        20,
    )


def test_price_movements_by_store(made, mart):
    actual = made["store_price_movements"].sort_values("store")
    days = mart.dropna(subset="store_id").groupby("store")
    assert np.allclose(actual.up_pct, 100 * days.skus_up.sum() / days.skus.sum())
    assert np.allclose(
        actual[["mean_rise", "mean_fall"]], days[["price_rise", "price_fall"]].mean()
    )


def test_event_effects_by_store(made, mart):
    means = mart.groupby(["store", mart.event_count > 0]).units.mean().unstack()
    actual = (
        made["store_event_effects"].query("comparison == 'event'").sort_values("store")
    )
    assert np.allclose(
        actual.uplift_pct, 100 * (means[True] / means[False] - 1), equal_nan=True
    )


def test_yearly_operations_count_each_store_once(made, mart):
    years = (
        mart.dropna(subset="store_id")
        .drop_duplicates(["sale_year", "store"])
        .groupby("sale_year")
    )
    actual = made["retail_yearly_operations"].sort_values("sale_year")
    sum_cols = ["staff", "tills", "self_checkouts"]
    assert np.array_equal(actual.store_count, years.size()) and np.array_equal(
        actual[sum_cols], years[sum_cols].sum()
    )


def test_repair_distributions(made):
    assert set(AMOUNTS) < set(made["repair_describe"].measure)
    for measure, *stats in made["repair_describe"].itertuples(index=False):
        values = made["repair_jobs_clean"][measure].dropna().astype(float)
        assert stats == pytest.approx(values.describe().tolist())
        assert_histogram(
            made["repair_numeric_histograms"], measure, "job_count", values, 20
        )


def test_repair_outliers(made):
    amounts = made["repair_jobs_clean"].set_index("job_id")[list(AMOUNTS)]
    q1 = amounts.quantile(0.25)
    q3 = amounts.quantile(0.75)
    is_outlier = (amounts < q1 - 1.5 * (q3 - q1)) | (amounts > q3 + 1.5 * (q3 - q1))
    expected = {
        job: ",".join(amounts.columns[flags])
        for job, flags in is_outlier.iterrows()
        if flags.any()
    }
    assert (
        expected
        and made["repair_estimate_outliers"].set_index("job_id").outlying.to_dict()
        == expected
    )


@pytest.mark.parametrize("year", [2022, 2023])
def test_repair_year_comparison(made, year):
    clean_jobs = made["repair_jobs_clean"]
    actual = made["repair_year_comparison"].set_index(["measure", "start_month"])
    start_dates = pd.to_datetime(clean_jobs.start_date).dt
    months = clean_jobs[start_dates.year == year].groupby(start_dates.month)
    totals = actual[f"in_{year}"]
    assert totals[totals > 0]["jobs"].to_dict() == months.size().to_dict()
    assert totals[totals > 0]["revenue"].to_dict() == pytest.approx(
        months.total_estimate.sum().to_dict()
    )


def test_rider_box_plot_stats(made):
    assert len(made["trips_rider_boxes"]) == 4
    for box in made["trips_rider_boxes"].itertuples():
        values = (
            made["trips_clean"]
            .groupby("user_type")
            .get_group(box.user_type)[box.measure]
            .dropna()
        )
        q1, q3 = values.quantile([0.25, 0.75])
        inliers = values[(values - (q1 + q3) / 2).abs() <= 2 * (q3 - q1) + 1e-9]
        expected = q1, q3, inliers.min(), inliers.max(), len(values) - len(inliers)
        actual = (
            box.q1,
            box.q3,
            box.low_whisker,
            box.high_whisker,
            box.low_outliers + box.high_outliers,
        )
        assert actual == pytest.approx(expected)


def test_rider_mix(made):
    mix = made["trips_rider_mix"]
    groups = made["trips_clean"].groupby(["user_type", "gender"], dropna=False)
    actual = mix.query("attribute == 'gender'").sort_values(["user_type", "level"])
    assert np.allclose(
        actual[["trips", "mean_minutes"]], groups.ride_minutes.agg(["size", "mean"])
    )
    assert mix.groupby(
        ["user_type", "attribute"]
    ).share_pct.sum().tolist() == pytest.approx([100] * 6)


def test_renamed_stations(made, raw):
    endpoints = [
        raw["bike_trips"].set_index(f"{end}_station_id")[f"{end}_station_name"]
        for end in ("from", "to")
    ]
    counts = (
        pd.concat(endpoints)
        .dropna()
        .map(lambda name: "".join(name.split()))
        .groupby(level=0)
        .nunique()
    )
    assert (
        made["trips_renamed_stations"].set_index("station_id").name_count.to_dict()
        == counts[counts > 1].to_dict()
    )


def test_charge_correlations(made):
    matrix = (
        made["telecom_intake"].dropna(subset="total_charges").corr(numeric_only=True)
    )
    actual = made["telecom_correlations"]
    expected = [
        matrix.loc[pair] for pair in zip(actual.first_column, actual.second_column)
    ]
    assert len(actual) == 3 and actual.correlation.tolist() == pytest.approx(expected)


def test_raw_table_audits(made, raw):
    key = ["table_name", "column_name"]
    missing = pd.concat({name: df.isna().sum() for name, df in raw.items()})
    assert (
        made["missing_value_audit"].set_index(key).missing_count.to_dict()
        == missing[missing > 0].to_dict()
    )
    extra_whitespace_counts = made["sheet_whitespace_audit"].set_index(key).untidy_count
    assert extra_whitespace_counts.sum() > 0
    for (sheet, column), count in extra_whitespace_counts.items():
        assert count == sum(
            len(" ".join(text.split())) < len(text)
            for text in raw[sheet][column].dropna()
        )
