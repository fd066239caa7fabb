"""End-to-end health pipeline: load CSV exports into the warehouse, then build and write the patient reports."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import total
from tallyloom.operators.quality import assert_no_violations
from tallyloom.plans.health.conditions import (
    code_audit,
    duration_report,
    episodes,
    most_chronic_patients,
    top_codes,
)
from tallyloom.plans.health.measurements import report_body_mass
from tallyloom.plans.health.patients import age_histogram, age_summary, demographics
from tallyloom.plans.health.warehouse import (
    HEALTH_TABLES,
    TABLE_PREFIX,
    health_table,
    load_health_records,
)
from tallyloom.runtime import run_concurrently
from tallyloom.sources.literals import literal_table
from tallyloom.sources.store import TableExistsError, TableStore
from tallyloom.sources.warehouse import Warehouse


def _reports(
    warehouse: Warehouse, audit_store: TableStore
) -> dict[str, tuple[Callable[[], DataFrame], Column]]:
    """Map each report name to its builder function and the control total used for reconciliation."""

    def read_patients() -> DataFrame:
        return health_table(warehouse, "patients")

    def read_conditions() -> DataFrame:
        return health_table(warehouse, "patient_conditions")

    def build_episodes() -> DataFrame:
        return episodes(read_conditions(), read_patients())

    return {
        "patient_demographics": (
            lambda: demographics(read_patients()),
            total("patient_count"),
        ),
        "patient_age_summary": (
            lambda: age_summary(read_patients()),
            total("patient_count"),
        ),
        "patient_age_histogram": (
            lambda: age_histogram(read_patients()),
            total("patient_count"),
        ),
        "condition_top_codes": (
            lambda: top_codes(read_conditions()),
            total("episodes"),
        ),
        "condition_code_audit": (
            lambda: code_audit(read_conditions()),
            total("episodes"),
        ),
        "condition_durations": (
            lambda: duration_report(build_episodes(), ["description"]),
            total("chronic_episodes"),
        ),
        "chronic_top_patients": (
            lambda: most_chronic_patients(build_episodes()),
            total("chronic_conditions"),
        ),
        "body_mass_report": (
            lambda: report_body_mass(warehouse, audit_store),
            F.count_if("is_anomaly"),
        ),
    }


def run_health(
    warehouse: Warehouse,
    source_dir: str,
    audit_store: TableStore,
    resume: bool = False,
    line_breaks: Collection[str] | None = None,
) -> DataFrame:
    """Load the three exports, write eight reports built from them, and summarize all eleven tables as read back.

    The load audit, patients with a birth date after their death date, and body mass limits go to ``audit_store``.
    Tables are never overwritten: an existing target table raises :class:`TableExistsError` unless ``resume`` is set
    to continue an interrupted run.
    """
    reports = _reports(warehouse, audit_store)
    existing = list(
        filter(
            warehouse.has_table,
            [*(TABLE_PREFIX + name for name in HEALTH_TABLES), *reports],
        )
    )
    if existing and not resume:
        raise TableExistsError(
            f"The schema {warehouse.schema} already has {', '.join(existing)}."
        )
    audit_store.bind_sources(
        {f"{name}.csv": f"{source_dir}/{name}.csv" for name in HEALTH_TABLES}
    )
    audit = load_health_records(warehouse, source_dir, line_breaks=line_breaks)
    assert_no_violations(
        audit.filter("status = 'failed'").select("table_name", "error"),
        "A source could not be loaded",
    )
    invalid_patients = health_table(warehouse, "patients").filter(
        "birth_date > death_date"
    )
    audit_store.publish({"load_audit": audit, "born_after_death": invalid_patients})

    def write_report(name: str) -> tuple:
        build, control_total = reports[name]
        if not warehouse.has_table(name):
            warehouse.write_table(name, build())
        return (
            name,
            "report",
            *warehouse.read_table(name).agg(F.count("*"), control_total).first(),
        )

    rows = [
        (record.table_name, "load", record.row_count, None)
        for record in audit.collect()
    ]
    rows += run_concurrently(warehouse.spark, write_report, reports)
    schema = "table_name string, stage string, row_count bigint, control_total bigint"
    return literal_table(warehouse.spark, rows, schema)
