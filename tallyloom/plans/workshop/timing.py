"""Repair timing reports: monthly coverage, lead times and punctuality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import days_between
from tallyloom.functions.numbers import total
from tallyloom.operators.aggregates import rate
from tallyloom.operators.cleaning import drop_missing
from tallyloom.operators.joins import aligned_ratio
from tallyloom.operators.periods import period_coverage
from tallyloom.operators.ranking import Desc, top_k_rows
from tallyloom.operators.reshape import melt
from tallyloom.plans.workshop.cleaning import read_jobs
from tallyloom.runtime import checkpoint

MILESTONES = ("towing", "authorization", "scheduled", "start", "end")
MILESTONE_PAIRS = (
    ("towing", "authorization"),
    ("towing", "start"),
    ("authorization", "scheduled"),
    ("authorization", "start"),
    ("authorization", "end"),
    ("scheduled", "start"),
    ("start", "end"),
)


def _read_workshop_jobs(
    spark: SparkSession, data_dir: str, output: str | None, columns: list[str]
) -> DataFrame:
    return drop_missing(
        read_jobs(spark, data_dir, output, ["workshop", *columns]), ["workshop"]
    )


def repair_month_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report missing months per workshop and year, to avoid comparing partial years with complete ones."""
    return period_coverage(
        _read_workshop_jobs(spark, data_dir, output, ["start_date"]),
        "start_date",
        ["workshop"],
    ).select(
        "workshop",
        F.col("year").alias("start_year"),
        F.col("rows").alias("job_count"),
        "months_present",
        F.array_join(F.col("missing_months").cast("array<string>"), ",").alias(
            "missing_months"
        ),
    )


def repair_lead_times(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the mean number of days between repair milestones for each workshop."""
    jobs = _read_workshop_jobs(
        spark, data_dir, output, [f"{milestone}_date" for milestone in MILESTONES]
    )
    lead_times = {
        f"{start}_to_{end}": days_between(f"{start}_date", f"{end}_date")
        for start, end in MILESTONE_PAIRS
    }
    is_towed = F.col("towing_date").isNotNull()
    lead_times["towed_authorization_to_scheduled"] = F.when(
        is_towed, lead_times["authorization_to_scheduled"]
    )
    grouped = melt(jobs, ["workshop"], lead_times, "span", "days").groupBy(
        "workshop", "span"
    )
    return grouped.agg(
        F.count("days").alias("job_count"), F.avg("days").alias("mean_days")
    )


def repair_punctuality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate towing and delivery delay metrics by workshop and start status (early, on time or late)."""
    jobs = _read_workshop_jobs(
        spark,
        data_dir,
        output,
        ["scheduled_date", "start_date", "towing_serial", "delay_days"],
    )
    lag = days_between("scheduled_date", "start_date")
    is_delayed = F.col("delay_days") > 0
    start_kind = (
        F.when(lag < 0, "early")
        .when(lag == 0, "on_time")
        .when(lag > 0, "late")
        .otherwise("unknown")
    )
    return jobs.groupBy("workshop", start_kind.alias("start_kind")).agg(
        F.count("*").alias("job_count"),
        F.count("towing_serial").alias("towed_jobs"),
        F.count_if(is_delayed).alias("delayed_jobs"),
        rate(is_delayed).alias("delayed_pct"),
        F.avg("delay_days").alias("mean_delay"),
    )


def repair_workshop_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize job count, hours worked, towing rate and delays for each workshop."""
    jobs = _read_workshop_jobs(
        spark,
        data_dir,
        output,
        ["body_hours", "paint_hours", "towing_serial", "delay_days"],
    )
    worked_hours = total(F.col("body_hours") + F.col("paint_hours"))
    return jobs.groupBy("workshop").agg(
        F.count("*").alias("job_count"),
        worked_hours.alias("worked_hours"),
        (worked_hours / F.count("*")).alias("hours_per_job"),
        rate(F.col("towing_serial").isNotNull()).alias("towed_pct"),
        rate(F.col("delay_days") > 0).alias("delayed_pct"),
        F.sum("delay_days").alias("delay_days"),
        F.avg("delay_days").alias("mean_delay"),
    )


def repair_most_delayed_brands(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top 15 brands by share of delayed jobs. Shares are computed before the limit is applied."""
    jobs = drop_missing(
        read_jobs(spark, data_dir, output, ["brand", "delay_days"]), ["brand"]
    )
    agg_exprs = F.count("*").alias("job_count"), F.count_if(
        F.col("delay_days") > 0
    ).alias("delayed_jobs")
    brand_counts = checkpoint(jobs.groupBy("brand").agg(*agg_exprs))
    delayed = brand_counts.filter("delayed_jobs > 0").drop("job_count")
    totals = brand_counts.drop("delayed_jobs")
    shares = aligned_ratio(
        delayed,
        totals,
        ["brand"],
        "delayed_jobs",
        "job_count",
        "delayed_share",
        missing=0.0,
    )
    ranked = top_k_rows(shares, [Desc("delayed_share"), "brand"], 15)
    return ranked.select("place", "brand", "job_count", "delayed_share")
