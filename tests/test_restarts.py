"""Test that a run resumes from its output directory without recomputation, and that other runs are rejected."""

import pytest
from tallyloom.plans.catalogue import jobs
from tallyloom.plans.health.end_to_end import run_health
from tallyloom.plans.health.warehouse import HEALTH_TABLES
from tallyloom.plans.retail.performance import retail_monthly_trend
from tallyloom.plans.telecom import prediction
from tallyloom.runtime import run_concurrently
from tallyloom.sources.delimited import write_csv
from tallyloom.sources.store import TableExistsError, TableStore
from tallyloom.sources.tables import read_raw
from tallyloom.sources.warehouse import LakeWarehouse
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("module", "job", "work"),
    [
        (prediction, "knn_churn_classifier", "nearest_neighbours"),
    ],
)
def test_rerun_reuses_stored_predictions(
    spark, tiny, tmp_path, monkeypatch, module, job, work
):
    first_result = getattr(module, job)(spark, tiny, str(tmp_path))
    monkeypatch.setattr(
        module, work, lambda *_: pytest.fail("The stored predictions were not used.")
    )
    assert_rows(getattr(module, job)(spark, tiny, str(tmp_path)), first_result)


def test_health_job_writes_reports_without_overwriting(spark, tiny, tmp_path):
    raw = {name: read_raw(spark, tiny, name) for name in HEALTH_TABLES}
    registry = jobs()
    for name, df in raw.items():
        write_csv(df, f"{tmp_path}/{name}.csv")
    warehouse = LakeWarehouse(spark)
    audit_store = TableStore(spark, f"{tmp_path}/checks")
    log = run_health(warehouse, str(tmp_path), audit_store)

    def verify_table(entry):
        stored_df = warehouse.read_table(entry.table_name)
        name = entry.table_name.removeprefix("df_")
        assert_rows(
            stored_df,
            raw[name] if entry.stage == "load" else registry[name](spark, tiny),
        )
        assert stored_df.count() == entry.row_count

    assert len(run_concurrently(spark, verify_table, log.collect())) == 11
    totals = dict(log.select("table_name", "control_total").collect())
    assert (
        totals["patient_demographics"] == 3 * raw["patients"].count()
        and totals["df_patients"] is None
    )
    assert audit_store.read("load_audit").count() == 3 and audit_store.has(
        "born_after_death"
    )
    with pytest.raises(TableExistsError):
        run_health(warehouse, str(tmp_path), audit_store)
    assert_rows(run_health(warehouse, str(tmp_path), audit_store, resume=True), log)
