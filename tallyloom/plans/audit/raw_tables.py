"""Audits of the raw tables before cleaning: missing values, duplicates, formatting issues and rule violations."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.quality import (
    cardinality_estimate,
    count_violations,
    duplicate_summary,
    list_violations,
    null_counts,
    profile,
    whitespace_audit,
)
from tallyloom.operators.reshape import union_all, union_labelled
from tallyloom.plans.retail.sheets import SHEET_TABLES
from tallyloom.plans.trips.cleaning import trip_rules
from tallyloom.sources.store import open_run_store
from tallyloom.sources.tables import RAW_SCHEMAS, read_raw


def _audit(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame], DataFrame],
    tables: Sequence[str],
) -> DataFrame:
    return union_labelled(
        {table: check(read_raw(spark, data_dir, table)) for table in tables},
        "table_name",
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, distinct and badly formatted values in every column of the main tables."""
    tables = [
        "store_days",
        "repair_jobs",
        "bike_trips",
        "telecom_customers",
        "bank_customers",
    ]
    return _audit(spark, data_dir, profile, tables)


def column_cardinality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every column in the largest tables to identify keys, flags and constants."""
    return _audit(
        spark,
        data_dir,
        cardinality_estimate,
        ["bike_trips", "store_days", "patient_observations"],
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows and incomplete rows in each table."""
    tables = [*SHEET_TABLES, "repair_jobs", "bike_trips", "bank_customers"]
    return _audit(spark, data_dir, duplicate_summary, tables)


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with missing values in all raw tables. Scans each table once and shuffles only the counts."""
    return _audit(spark, data_dir, null_counts, list(RAW_SCHEMAS)).filter(
        "missing_count > 0"
    )


def sheet_whitespace_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values with extra whitespace in each string column of the manually entered retail sheets."""
    return _audit(spark, data_dir, whitespace_audit, SHEET_TABLES)


def _rules() -> dict[str, dict[str, Column]]:
    implies_internet = ~F.col("streaming_movies").eqNullSafe("No internet service")
    return {
        "bike_trips": trip_rules(),
        "patients": {"born_after_death": F.col("birth_date") > F.col("death_date")},
        "telecom_customers": {
            "films_without_internet": (F.col("internet_service") == "No")
            & implies_internet
        },
    }


def rule_violations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the rows that violate ordering, range and implication rules. Also writes the violating rows per table."""
    checks = {
        table: (read_raw(spark, data_dir, table), rules)
        for table, rules in _rules().items()
    }
    violations = {
        f"{table}_violations": list_violations(*check)
        for table, check in checks.items()
    }
    open_run_store(spark, data_dir, output).publish(violations)
    return union_all(count_violations(*check) for check in checks.values())
