"""Subscriber churn reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.lookups import map_strict, recode
from tallyloom.functions.numbers import percent
from tallyloom.operators.aggregates import (
    correlation_matrix,
    rate,
    value_counts,
    with_shares,
)
from tallyloom.operators.charts import pair_density
from tallyloom.operators.cleaning import drop_missing
from tallyloom.operators.ranking import Desc, with_row_number
from tallyloom.operators.reshape import melt
from tallyloom.plans.telecom.intake import read_billed_subscribers
from tallyloom.sources.store import open_run_store

ATTRIBUTES = (
    *(
        "gender",
        "senior_citizen",
        "partner",
        "dependents",
        "phone_service",
        "multiple_lines",
        "internet_service",
    ),
    *(
        "online_security",
        "online_backup",
        "device_protection",
        "tech_support",
        "streaming_tv",
        "streaming_movies",
    ),
    *("contract", "paperless_billing", "payment_method"),
)
DASHBOARD_ATTRIBUTES = (
    "gender",
    "contract",
    "paperless_billing",
    "payment_method",
    "churn",
)
MEASURES = ("tenure", "monthly_charges", "total_charges")
HIGH_CHURN_THRESHOLD_PCT = 40
FIRST_YEAR_MONTHS = 12


def telecom_churn_drivers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank subscriber attribute levels by churn rate and flag high-churn levels. Also publish the overall rate."""
    subscribers = drop_missing(
        read_billed_subscribers(spark, data_dir), ["churn"]
    ).withColumn(
        "senior_citizen",
        recode(F.col("senior_citizen").cast("string"), {"0": "No", "1": "Yes"}),
    )
    churned = F.col("churn") == "Yes"
    metrics = [
        F.count("*").alias("customers"),
        F.count_if(churned).alias("churned"),
        rate(churned).alias("churn_pct"),
    ]
    open_run_store(spark, data_dir, output).publish(
        {"overall_churn": subscribers.agg(*metrics)}
    )
    levels = drop_missing(
        melt(subscribers, ["churn"], ATTRIBUTES, "attribute", "level")
    )
    rates = levels.groupBy("attribute", "level").agg(
        *metrics, (rate(churned) > HIGH_CHURN_THRESHOLD_PCT).alias("is_driver")
    )
    ranked = with_row_number(rates, [Desc("churn_pct"), "attribute", "level"], "place")
    return ranked.withColumn("place", F.col("place").cast("int"))


def telecom_segment_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare senior and non-senior first-year subscribers by count, spend and attribute distribution."""
    new_subscribers = read_billed_subscribers(spark, data_dir).filter(
        F.col("tenure") <= FIRST_YEAR_MONTHS
    )
    segment = map_strict("senior_citizen", {1: "Senior", 0: "Not Senior"})
    new_subscribers = drop_missing(
        new_subscribers.withColumn("segment", segment), ["segment"]
    )
    totals = new_subscribers.groupBy("segment").agg(
        F.count("*").alias("size"), F.sum("total_charges").alias("spend")
    )
    segment_shares = F.broadcast(
        with_shares(totals, {"segment_pct": "size", "spend_pct": "spend"})
    )
    levels = value_counts(
        new_subscribers, DASHBOARD_ATTRIBUTES, ["segment"], "customers"
    )
    level_pct = percent("customers", "size").alias("level_pct")
    return levels.join(segment_shares, "segment").select(
        *levels.columns, level_pct, "segment_pct", "spend_pct"
    )


def telecom_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise 2D histograms of tenure, monthly charges and total charges by churn status."""
    return pair_density(
        read_billed_subscribers(spark, data_dir),
        MEASURES,
        hue="churn",
        bins=20,
        name="customers",
    )


def telecom_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of tenure, monthly charges and total charges."""
    return correlation_matrix(read_billed_subscribers(spark, data_dir), MEASURES)
