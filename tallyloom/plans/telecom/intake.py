"""Subscriber ingestion and contact detail validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import parse_decimal
from tallyloom.functions.text import regex_extract, regex_validate
from tallyloom.operators.cleaning import cast_columns, nan_to_null, quarantine
from tallyloom.operators.quality import null_counts, assert_no_violations
from tallyloom.operators.reshape import union_labelled
from tallyloom.sources.delimited import read_csv
from tallyloom.sources.store import TableStore, open_run_store
from tallyloom.sources.tables import read_raw

# Portuguese landline or mobile number with an optional country code. Group 1 captures the national number.
PHONE_PATTERN = r"(?:351|\+351|00351)?([29][0-9]{8})"
ADULT_MEMBER_PATTERN = "[0-9]{5}"
CHILD_MEMBER_PATTERN = "[0-9]{5}-i"
ZERO_PADDED_NUMBER_PATTERN = "0+([1-9][0-9]*)"


def read_billed_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read subscribers, parse ``total_charges`` as a number and drop rows where the result is null."""
    parsed = read_raw(spark, data_dir, "telecom_customers").withColumn(
        "total_charges", parse_decimal("total_charges")
    )
    return parsed.filter(F.col("total_charges").isNotNull())


def _parse_subscribers(raw_df: DataFrame) -> DataFrame:
    normalized = cast_columns(nan_to_null(raw_df), {"senior_citizen": "string"})
    return normalized.withColumn("total_charges", parse_decimal("total_charges"))


def ingest_subscribers(raw_df: DataFrame, store: TableStore) -> DataFrame:
    """Publish subscribers with valid total charges, quarantine the rest to CSV, and return both with an ``outcome``.

    The CSV preserves the raw charge values for manual correction.
    """
    valid_df, rejected_df = quarantine(
        raw_df, parse_decimal("total_charges").isNotNull()
    )
    stored_df = store.publish(
        {
            "subscribers": _parse_subscribers(valid_df),
            "missing_values": null_counts(_parse_subscribers(raw_df)),
        }
    )["subscribers"]
    assert_no_violations(
        stored_df.filter(F.col("total_charges").isNull()),
        "A kept subscriber lacks total charges",
    )
    quarantined_df = read_csv(
        store.spark,
        store.export_csv("quarantine", rejected_df),
        raw_df.schema,
        keep_empty_text=True,
    )
    return union_labelled(
        {"kept": stored_df, "quarantined": _parse_subscribers(quarantined_df)},
        "outcome",
    )


def telecom_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse total charges and quarantine subscribers whose value is missing or unparseable."""
    store = open_run_store(spark, data_dir, output)
    subscribers = ingest_subscribers(
        read_raw(spark, data_dir, "telecom_customers"), store
    )
    return subscribers.select(
        "customer_id",
        "outcome",
        "senior_citizen",
        "tenure",
        "monthly_charges",
        "total_charges",
        "churn",
    )


def telecom_contact_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate phone and member numbers and extract significant digits. Also publish subscribers with valid phones."""
    subscribers = read_raw(spark, data_dir, "telecom_customers")
    phone_valid = regex_validate("phone", PHONE_PATTERN)
    open_run_store(spark, data_dir, output).publish(
        {"reachable_subscribers": subscribers.filter(phone_valid)}
    )
    member_kind = (
        F.when(regex_validate("member_no", ADULT_MEMBER_PATTERN), "adult")
        .when(regex_validate("member_no", CHILD_MEMBER_PATTERN), "child")
        .otherwise("invalid")
    )
    return subscribers.select(
        "customer_id",
        phone_valid.alias("phone_valid"),
        regex_extract("phone", PHONE_PATTERN, 1, "whole").alias("national_number"),
        member_kind.alias("member_kind"),
        regex_extract("member_no", ZERO_PADDED_NUMBER_PATTERN, 1, "whole").alias(
            "member_digits"
        ),
    )
