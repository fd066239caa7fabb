"""Reconcile report totals against each other and the raw tables, without using reference SQL queries."""

import inspect

import numpy as np
import pandas as pd
import pytest
from tallyloom.plans.catalogue import jobs
from tallyloom.runtime import run_concurrently
from tallyloom.sources.tables import raw_path

REPORT_JOBS = """
    chronic_summary city_annual_performance city_monthly_trend city_sales_describe city_store_operations
    condition_durations forecast_features forecast_sparse_matrix repair_brand_mix repair_most_delayed_brands
    repair_workshop_summary retail_annual_performance retail_area_calendar retail_busiest_event_days retail_chain_years
    retail_monthly_trend retail_repeated_days retail_store_operations store_checkout_mix
""".split()


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("reconciled"))


@pytest.fixture(scope="module")
def made(spark, small, output) -> dict[str, pd.DataFrame]:
    registry, results = jobs(), {}

    def run_job(name: str) -> pd.DataFrame:
        output_args = [output] * (
            "output" in inspect.signature(registry[name]).parameters
        )
        return registry[name](spark, small, *output_args).toPandas()

    for names in (["retail_mart_build", "repair_jobs_clean"], REPORT_JOBS):
        results.update(zip(names, run_concurrently(spark, run_job, names)))
    return results


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("retail_chain_years", "retail_monthly_trend"),
        ("retail_chain_years", "retail_mart_build"),
        ("city_annual_performance", "retail_annual_performance"),
        ("city_monthly_trend", "retail_annual_performance"),
    ],
)
def test_yearly_sales_totals_match(made, one, other):
    totals = [
        made[name].groupby("sale_year")[["revenue", "units"]].sum().to_numpy()
        for name in (one, other)
    ]
    assert totals[0] == pytest.approx(totals[1])


def test_calendar_deduplicates_store_days(made):
    mart = made["retail_mart_build"]
    days = mart.dropna(subset="store_id").drop_duplicates(["store", "sale_date"])
    totals = (
        made["retail_area_calendar"].groupby("area_kind")[["events", "holidays"]].sum()
    )
    assert (
        totals.to_numpy().tolist()
        == [[days.event_count.sum(), (days.holiday != "não houve feriado").sum()]] * 2
    )
    assert (
        0
        < len(made["retail_repeated_days"])
        == mart.duplicated(["store", "sale_date"], keep=False).sum()
    )
    assert (
        sorted(made["retail_busiest_event_days"].event_count)
        == sorted(days.event_count)[-15:]
    )


def test_checkout_mix_ranks_every_source_store(made, small):
    stores = (
        pd.read_parquet(raw_path(small, "stores"))
        .dropna(subset="store")
        .drop_duplicates("section_id")
    )
    ranked = made["store_checkout_mix"].sort_values("place")
    assert (
        ranked.place.tolist() == list(range(1, len(stores) + 1))
        and ranked.tills.sum() == stores.tills.sum()
    )
    assert ranked.self_checkout_pct.dropna().is_monotonic_decreasing


def test_city_reports_reconcile_with_regions_and_mart(made):
    assert (
        made["city_store_operations"].store_count.sum()
        == made["retail_store_operations"].store_count.sum()
    )
    revenue = (
        made["city_sales_describe"]
        .query("measure == 'revenue'")
        .set_index("city")
        .sort_index()
    )
    assert revenue["mean"].tolist() == pytest.approx(
        made["retail_mart_build"].groupby("city").revenue.mean().tolist()
    )


def test_chronic_episode_totals_match(made):
    count_cols = ["episodes", "chronic_episodes"]
    assert (
        made["chronic_summary"][count_cols].sum().tolist()
        == made["condition_durations"][count_cols].sum().tolist()
    )


def test_workshop_reports_reconcile_with_clean_jobs(made):
    clean_jobs = made["repair_jobs_clean"]
    assert (
        made["repair_workshop_summary"].job_count.sum() == clean_jobs.workshop.count()
    )
    amounts = clean_jobs.dropna(subset="brand").filter(
        regex="(parts|labour|material)_estimate"
    )
    assert made["repair_brand_mix"].amount.sum() == pytest.approx(amounts.sum().sum())
    delay_rates = (clean_jobs.delay_days > 0).groupby(clean_jobs.brand).mean()
    assert sorted(made["repair_most_delayed_brands"].delayed_share) == pytest.approx(
        sorted(delay_rates)[-15:]
    )
