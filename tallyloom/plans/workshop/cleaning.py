"""Parse and clean the workshops' text export into a typed table of repair jobs."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tallyloom.functions.columns import row_sum
from tallyloom.functions.dates import add_days, date_from_serial, parse_date
from tallyloom.functions.lookups import recode
from tallyloom.functions.numbers import coerce_int, parse_money
from tallyloom.operators.cleaning import fill_nulls_from, quarantine
from tallyloom.operators.quality import duplicate_summary, profile
from tallyloom.sources.store import TableStore, open_run_store, read_stored_table
from tallyloom.sources.tables import read_raw

JOBS_TABLE = "repair_jobs"
COMPONENTS = (
    "parts",
    "body_labour",
    "paint_labour",
    "paint_material",
    "extra_material",
)
AMOUNTS = tuple(f"{component}_estimate" for component in COMPONENTS)
HOURS = ("body_hours", "paint_hours", "body_hours_estimate", "paint_hours_estimate")
COUNTS = ("kms", "repair_time", "delay_days")
PLANNING_DATES = (
    "creation_date",
    "appraisal_date",
    "authorization_date",
    "scheduled_date",
)
REPAIR_DATES = ("start_date", "end_date")
JOB_COLUMNS = (
    *("job_id", "workshop", "brand", "car_model", "immobilized", *COUNTS),
    *(
        *PLANNING_DATES,
        "towing_date",
        *REPAIR_DATES,
        *AMOUNTS,
        "total_estimate",
        *HOURS,
    ),
)

# Parts or body labour estimates above this threshold (in euros) are write-offs or data entry errors.
MAX_ESTIMATE = 10_000
TOWING_EPOCH = datetime.date(1900, 1, 1)
YES_NO_TRANSLATIONS = {"Sim": "Yes", "Não": "No"}


def parse_jobs(raw_df: DataFrame) -> DataFrame:
    """Parse amounts, counts and dates. Fill null start and end dates with the scheduled start and planned end."""
    parsed = raw_df.withColumns(
        {
            **{name: parse_money(name) for name in (*AMOUNTS, *HOURS)},
            **{name: coerce_int(name) for name in COUNTS},
            **{name: parse_date(name) for name in PLANNING_DATES},
            **{name: parse_date(name, ["dd/MM/yy"]) for name in REPAIR_DATES},
            "towing_date": date_from_serial("towing_serial", TOWING_EPOCH),
            "immobilized": recode("immobilized", YES_NO_TRANSLATIONS),
        }
    )
    filled = fill_nulls_from(
        parsed,
        {
            "start_date": "scheduled_date",
            "end_date": add_days("start_date", "repair_time"),
        },
    )
    return filled.withColumn("total_estimate", row_sum(AMOUNTS))


def _is_plausible() -> Column:
    parts = parse_money("parts_estimate")
    labour = parse_money("body_labour_estimate")
    return (parts <= MAX_ESTIMATE) & (labour <= MAX_ESTIMATE)


def read_jobs(
    spark: SparkSession, data_dir: str, output: str | None, columns: Sequence[str]
) -> DataFrame:
    """Read the :func:`repair_jobs_clean` table in ``output`` if present, or filter, parse and deduplicate raw jobs.

    Only ``job_id`` and ``columns`` are read and shuffled.
    """
    stored_df = read_stored_table(spark, data_dir, output, JOBS_TABLE)
    if stored_df is not None:
        return stored_df.select("job_id", *columns)
    valid_df = read_raw(spark, data_dir, "repair_jobs").filter(_is_plausible())
    return parse_jobs(valid_df).select("job_id", *columns).distinct()


def clean_repair_jobs(raw_df: DataFrame, store: TableStore) -> DataFrame:
    """Publish cleaned jobs, rejected jobs and data quality reports.

    Columns that no report uses are dropped if constant and passed through otherwise.
    """
    valid_df, rejected_df = quarantine(raw_df.distinct(), _is_plausible())
    reports = {
        "repair_profile": profile(raw_df),
        "repair_duplicates": duplicate_summary(raw_df),
        "removed_jobs": rejected_df,
    }
    constant_cols_df = (
        store.publish(reports)["repair_profile"]
        .filter("distinct_count <= 1")
        .select("column_name")
    )
    required_cols = [*JOB_COLUMNS, "towing_serial"]
    handled_cols = {
        *required_cols,
        *(row.column_name for row in constant_cols_df.collect()),
    }
    jobs = parse_jobs(valid_df).select(
        *required_cols, *[name for name in raw_df.columns if name not in handled_cols]
    )
    return store.publish({JOBS_TABLE: jobs, "constant_columns": constant_cols_df})[
        JOBS_TABLE
    ]


def repair_jobs_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse repair jobs, translate yes/no values, fill missing dates and drop jobs with implausible estimates."""
    store = open_run_store(spark, data_dir, output)
    return clean_repair_jobs(read_raw(spark, data_dir, "repair_jobs"), store).select(
        *JOB_COLUMNS
    )
