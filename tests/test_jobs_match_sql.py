"""Test that every job with a SQL equivalent matches DuckDB on edge-case data."""

import shutil

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tallyloom.plans.catalogue import jobs
from tallyloom.plans.equivalents import equivalent_sql, has_equivalent_sql
from tallyloom.runtime import run_concurrently
from tallyloom.sources.tables import raw_path
from tests.support import assert_matches_sql, submit_selected_jobs

JOBS = jobs()


def assert_scalable_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward):
    """Run the selected jobs on edge-case data, checking the physical plan of every table they write."""

    def run_job(name):
        result = JOBS[name](spark, awkward)
        return result, result.toArrow()

    def init_with_plan_check(writer, df, original_init=DataFrameWriter.__init__):
        assert_scalable_plan(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        return submit_selected_jobs(request, run_job)


@pytest.fixture(scope="module")
def results_from_clean_tables(request, spark, awkward, tmp_path_factory):
    """Run reports against stored clean tables, using a data directory that omits the large raw tables."""
    output_dir = str(tmp_path_factory.mktemp("cleaned"))
    data_dir = str(tmp_path_factory.mktemp("stores_only"))
    shutil.copy(raw_path(awkward, "stores"), data_dir)
    cleaning_jobs = ["retail_mart_build", "trips_clean", "repair_jobs_clean"]
    run_concurrently(
        spark, lambda name: JOBS[name](spark, awkward, output_dir), cleaning_jobs
    )
    return submit_selected_jobs(
        request, lambda name: JOBS[name](spark, data_dir, output_dir).toArrow()
    )


@pytest.fixture(scope="module")
def empty_results(request, spark, empty):
    return submit_selected_jobs(
        request, lambda name: JOBS[name](spark, empty).collect()
    )


@pytest.mark.parametrize("name", list(filter(has_equivalent_sql, JOBS)))
def test_job_matches_sql_with_a_scalable_plan(awkward, awkward_results, name):
    result_df, arrow_table = awkward_results[name].result()
    assert_matches_sql(arrow_table, awkward, equivalent_sql(name))
    assert_scalable_plan(result_df)


@pytest.mark.parametrize(
    ("name", "rows"),
    {
        "bank_anova": 2,
        "bank_chi_square": 7,
        "bank_leakage_screen": 36,
        "bank_normality_test": 7,
        "column_cardinality_estimate": 29,
        "patient_age_histogram": 0,
        "patient_age_summary": 1,
        "retail_calendar_effects": 4,
        "retail_describe": 8,
        "retail_join_audit": 3,
        "revenue_lasso": 0,
        "rule_violations": 6,
    }.items(),
)
def test_job_handles_empty_tables(empty_results, name, rows):
    assert len(empty_results[name].result()) == rows
