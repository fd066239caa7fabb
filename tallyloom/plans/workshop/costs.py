"""Reports on repair revenue and the accuracy of labour hour estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.arrays import row_proportions
from tallyloom.functions.columns import row_sum
from tallyloom.functions.numbers import ratio, total
from tallyloom.operators.aggregates import (
    column_proportions,
    component_totals,
    mean_of_ratios,
    rate,
    with_shares,
)
from tallyloom.operators.charts import histogram
from tallyloom.operators.cleaning import drop_missing
from tallyloom.operators.periods import calendar_profile, compare_series
from tallyloom.operators.quality import iqr_outliers
from tallyloom.operators.quantiles import describe
from tallyloom.operators.ranking import Desc, with_row_number
from tallyloom.plans.workshop.cleaning import (
    AMOUNTS,
    COMPONENTS,
    COUNTS,
    HOURS,
    read_jobs,
)
from tallyloom.runtime import checkpoint, materialize

MEASURES = (*COUNTS, *AMOUNTS, "total_estimate", *HOURS)


def _revenue_mix(
    spark: SparkSession, data_dir: str, output: str | None, by: str
) -> DataFrame:
    jobs = drop_missing(read_jobs(spark, data_dir, output, [by, *AMOUNTS]), [by])
    mix = component_totals(
        jobs, dict(zip(COMPONENTS, AMOUNTS)), [by]
    ).withColumnRenamed("share_pct", f"{by}_pct")
    return with_shares(checkpoint(mix), {"component_pct": "amount"}, by=["component"])


def repair_revenue_mix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Break down each workshop's estimated revenue into parts, labour and materials."""
    return _revenue_mix(spark, data_dir, output, "workshop")


def repair_brand_mix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Break down each car brand's estimated revenue into parts, labour and materials."""
    return _revenue_mix(spark, data_dir, output, "brand")


def repair_cost_proportions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Express each amount as a fraction of its job's total and of its component's total across all jobs."""
    job_amounts = read_jobs(spark, data_dir, output, AMOUNTS).select(
        "job_id", F.array(*AMOUNTS).alias("amount")
    )
    shares = column_proportions(
        materialize(job_amounts), "amount", len(AMOUNTS), "column_share"
    ).withColumns(
        {"row_share": row_proportions("amount"), "component": F.lit(list(COMPONENTS))}
    )
    return shares.select(
        "job_id",
        F.inline(F.arrays_zip("component", "amount", "row_share", "column_share")),
    )


def repair_labour_hours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare estimated with worked hours per workshop and month, and derive the hourly rates charged."""
    columns = [
        "workshop",
        "start_date",
        "body_labour_estimate",
        "paint_labour_estimate",
        *HOURS,
    ]
    jobs = drop_missing(read_jobs(spark, data_dir, output, columns), ["workshop"])
    estimated_hours = total(row_sum(["body_hours_estimate", "paint_hours_estimate"]))
    worked_hours = total(row_sum(["body_hours", "paint_hours"]))
    measures = {
        "job_count": F.count("*"),
        "estimated_hours": estimated_hours,
        "worked_hours": worked_hours,
        "estimate_ratio": ratio(estimated_hours, worked_hours),
        "body_rate": mean_of_ratios("body_labour_estimate", "body_hours_estimate"),
        "paint_rate": mean_of_ratios("paint_labour_estimate", "paint_hours_estimate"),
    }
    return calendar_profile(
        jobs,
        "start_date",
        {"start_year": "year", "start_month": "month"},
        measures,
        ["workshop"],
    )


def repair_brand_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank car brands by repair count, with revenue and delay metrics."""
    revenue = total("total_estimate")
    brands = (
        read_jobs(spark, data_dir, output, ["brand", "total_estimate", "delay_days"])
        .groupBy("brand")
        .agg(
            F.count("*").alias("job_count"),
            revenue.alias("revenue"),
            (revenue / F.count("*")).alias("revenue_per_job"),
            rate(F.col("delay_days") > 0).alias("delayed_pct"),
            F.avg("delay_days").alias("mean_delay"),
        )
    )
    non_null_brands = drop_missing(
        with_shares(checkpoint(brands), {"revenue_pct": "revenue"}), ["brand"]
    )
    ranked = with_row_number(non_null_brands, [Desc("job_count"), "brand"], "place")
    metric_cols = [
        "job_count",
        "revenue",
        "revenue_per_job",
        "revenue_pct",
        "delayed_pct",
        "mean_delay",
    ]
    return ranked.select("brand", F.col("place").cast("int"), *metric_cols)


def repair_year_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Sequence[int] = (2022, 2023),
) -> DataFrame:
    """Compare monthly job counts, revenue, labour revenue and hours worked across ``years``."""
    labour_cols = ("body_labour_estimate", "paint_labour_estimate")
    hours_cols = ("body_hours", "paint_hours")
    jobs = read_jobs(
        spark,
        data_dir,
        output,
        ["start_date", "total_estimate", *labour_cols, *hours_cols],
    )
    measures = {
        "jobs": F.count("*"),
        "revenue": total("total_estimate"),
        "labour_revenue": total(row_sum(labour_cols)),
        "worked_hours": total(row_sum(hours_cols)),
    }
    jobs_with_month = jobs.withColumn("start_month", F.month("start_date"))
    year_cols = {year: f"in_{year}" for year in years}
    return compare_series(
        jobs_with_month, ["start_month"], F.year("start_date"), year_cols, measures
    )


def repair_estimate_outliers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List jobs with amounts outside the IQR fences, along with the names of the outlying columns."""
    jobs = iqr_outliers(read_jobs(spark, data_dir, output, AMOUNTS), AMOUNTS).filter(
        F.size("outlying") > 0
    )
    return jobs.select("job_id", F.array_join("outlying", ",").alias("outlying"))


def repair_numeric_histograms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute a 20-bin histogram of each numeric column to inspect its distribution before modelling."""
    return histogram(
        read_jobs(spark, data_dir, output, MEASURES),
        MEASURES,
        bins=20,
        name="job_count",
    )


def repair_describe(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric repair job column."""
    summary = describe(read_jobs(spark, data_dir, output, MEASURES), MEASURES)
    return summary.toDF(
        "measure", "job_count", "mean", "std", "lowest", "q1", "q2", "q3", "highest"
    )
