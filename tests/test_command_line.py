"""Test the CLI commands and the auxiliary tables that jobs write alongside their main output."""

import zipfile

import pytest

from tallyloom.cli import main
from tallyloom.operators.quality import DataQualityError, join_audit
from tallyloom.plans.retail.mart import build_mart, mart_dimensions
from tallyloom.plans.retail.sheets import SHEET_TABLES, Sheets, clean_sheet
from tallyloom.sources.delimited import read_csv, write_csv
from tallyloom.sources.store import TableStore
from tallyloom.sources.tables import raw_path, raw_schema, read_raw
from tallyloom.streaming.balances import balances
from tests.awkward_tables import write_first_rows
from tests.support import assert_rows


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert "retail_annual_performance: Report each region's" in capsys.readouterr().out


def test_run_writes_result_and_report_tables(spark, tiny, tmp_path):
    main(["run", "repair_jobs_clean", "--data", tiny, "--output", str(tmp_path)])
    store = TableStore(spark, str(tmp_path))
    assert_rows(store.read("constant_columns"), [("situation",), ("status",)])
    total_rows = (
        store.read("repair_jobs_clean").count() + store.read("removed_jobs").count()
    )
    assert total_rows == read_raw(spark, tiny, "repair_jobs").distinct().count()


def test_mart_is_built_from_four_sources_and_exported_to_csv(spark, tiny, tmp_path):
    flags = ["--sales", "--stores", "--events", "--holidays"]
    path_args = [
        f"{flag}={raw_path(tiny, table)}" for flag, table in zip(flags, SHEET_TABLES)
    ]
    main(["mart", *path_args, "--output", str(tmp_path), "--csv"])
    store = TableStore(spark, str(tmp_path))
    assert_rows(
        read_csv(spark, store.path("mart_csv"), store.read("mart").schema),
        store.read("mart"),
    )
    assert (
        store.read("join_checks").count(),
        store.read("source_duplicates").count(),
    ) == (3, 4)


def test_mart_is_not_written_on_join_fan_out(spark, tiny, tmp_path):
    sheets = Sheets.in_folder(spark, tiny)
    store = TableStore(spark, str(tmp_path))
    conflicting_stores = sheets.stores.union(
        sheets.stores.withColumn("staff", sheets.stores.staff + 1)
    )
    with pytest.raises(DataQualityError):
        build_mart(
            Sheets(sheets.sales, conflicting_stores, sheets.events, sheets.holidays),
            store,
        )
    assert not store.has("mart")


def test_join_checks_match_full_audit_for_fresh_and_resumed_runs(
    spark, awkward, tmp_path
):
    sheets = Sheets.in_folder(spark, awkward)
    fresh_store, resumed_store = (
        TableStore(spark, str(tmp_path / name)) for name in ("whole", "stopped")
    )
    resumed_store.write("mart", build_mart(sheets, fresh_store))
    build_mart(sheets, resumed_store)
    audit = (
        join_audit(clean_sheet(sheets.sales), mart_dimensions(sheets))
        .drop("max_matches")
        .collect()
    )
    assert all(0 < step.unmatched_rows < step.rows_before for step in audit)
    for store in (fresh_store, resumed_store):
        assert_rows(store.read("join_checks"), audit)


def test_ingested_exports_can_be_streamed(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "export.zip", "w") as archive:
        archive.writestr(
            "rows.csv",
            ",".join(raw_schema("shop_transactions").names)
            + "\n7,1,3/1/2022,a,b,2,9.5,Web\n",
        )
    main(
        [
            "ingest",
            "shop_transactions",
            "--source",
            str(tmp_path),
            "--data",
            str(tmp_path / "raw"),
        ]
    )
    landing_path = raw_path(str(tmp_path / "raw"), "shop_transactions")
    main(
        [
            "stream",
            "balances",
            "--landing",
            landing_path,
            "--output",
            str(tmp_path / "live"),
        ]
    )
    assert_rows(
        balances(spark, str(tmp_path / "live"))
        .read()
        .select("transaction_id", "net_amount"),
        [(7, 9.5)],
    )


def test_load_fails_when_source_is_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="could not be loaded"):
        main(
            [
                "load",
                "allergies",
                f"--source={tmp_path}",
                f"--location={tmp_path}/lake",
                "--schema=health",
            ]
        )


def test_output_dir_cannot_be_reused_with_different_data_or_options(
    spark, tiny, tmp_path
):
    (tmp_path / "raw").mkdir()
    data_dir = write_first_rows(tiny, str(tmp_path / "raw"), 50)
    command = [
        "run",
        "revenue_lasso",
        f"--data={data_dir}",
        f"--output={tmp_path}/results",
    ]
    for _ in range(2):
        main([*command, "--set", "alpha=1e12"])
    weights = dict(
        TableStore(spark, f"{tmp_path}/results").read("revenue_lasso").collect()
    )
    assert weights.pop("intercept") > 0 and set(weights.values()) == {0}
    with pytest.raises(SystemExit, match="differs in alpha"):
        main(command)
    write_first_rows(tiny, data_dir, 60)
    with pytest.raises(SystemExit, match="differs in .*store_days"):
        main([*command, "--set", "alpha=1e12"])


def test_ingest_maps_custom_headers_to_raw_schema(spark, tiny, tmp_path):
    jobs = read_raw(spark, tiny, "repair_jobs").replace("", None)
    write_csv(
        jobs.withColumnRenamed("parts_estimate", "Orç. peças (€)"),
        f"{tmp_path}/export",
        separator=";",
    )
    (tmp_path / "headers.json").write_text(
        '{"Orç. peças (€)": "parts_estimate"}', encoding="utf-8"
    )
    path_args = [
        f"--source={tmp_path}/export",
        f"--headers={tmp_path}/headers.json",
        f"--data={tmp_path}",
    ]
    main(["ingest", "repair_jobs", *path_args])
    assert_rows(read_raw(spark, str(tmp_path), "repair_jobs"), jobs)


def test_jobs_run_sequentially_without_copying_stored_results(spark, tiny, tmp_path):
    main(
        [
            "run",
            "trips_clean",
            "trips_weekend_effect",
            f"--data={tiny}",
            f"--output={tmp_path}",
        ]
    )
    store = TableStore(spark, str(tmp_path))
    assert store.has("trips") and not store.has("trips_clean")
    assert (
        sum(row.trips for row in store.read("trips_weekend_effect").collect())
        == store.read("trips").count()
    )
