"""Reports on condition frequency, episode duration and patients with chronic conditions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import days_between, days_to_years
from tallyloom.functions.numbers import round_to
from tallyloom.functions.text import concat_label
from tallyloom.operators.joins import with_aggregates, skew_join, with_file_row_index
from tallyloom.operators.ranking import Desc, top_k_rows
from tallyloom.plans.health.warehouse import health_table, open_health_records
from tallyloom.runtime import checkpoint
from tallyloom.sources.tables import read_raw

# An episode is chronic if it lasts at least two full years.
CHRONIC_DAYS = 731


def episodes(
    conditions: DataFrame, patients: DataFrame, death_overrides_stop: bool = True
) -> DataFrame:
    """Join episodes to patients and add their duration in ``days``, dropping unmatched rows and null durations.

    An open episode ends on the death date. With ``death_overrides_stop``, that also overrides a recorded stop date.
    """
    patient_details = patients.select(
        "patient_id", "death_date", "first_name", "last_name"
    )
    joined = skew_join(conditions, patient_details, ["patient_id"])
    end_date = (
        F.coalesce("death_date", "stop_date")
        if death_overrides_stop
        else F.coalesce("stop_date", "death_date")
    )
    return joined.withColumn("days", days_between("start_date", end_date)).filter(
        F.col("days").isNotNull()
    )


def duration_report(
    episodes_df: DataFrame, by: Sequence[str], chronic_days: int = CHRONIC_DAYS
) -> DataFrame:
    """Compute each group's mean episode duration, plus the count and duration in whole years of chronic episodes."""
    is_chronic = F.col("days") >= chronic_days
    chronic_years = F.when(is_chronic, days_to_years("days"))
    mean_days = round_to(F.avg("days")).cast("bigint")
    return episodes_df.groupBy(*by).agg(
        F.count("*").alias("episodes"),
        mean_days.alias("mean_days"),
        F.when(mean_days > 365, days_to_years(mean_days)).alias("mean_years"),
        (mean_days >= chronic_days).alias("is_chronic"),
        F.count_if(is_chronic).alias("chronic_episodes"),
        F.count_distinct(F.when(is_chronic, F.col("patient_id"))).alias(
            "chronic_patients"
        ),
        F.min(chronic_years).alias("min_years"),
        F.max(chronic_years).alias("max_years"),
        F.avg(chronic_years).alias("avg_years"),
    )


def _read_episodes(
    spark: SparkSession, data_dir: str, death_overrides_stop: bool = True
) -> DataFrame:
    warehouse = open_health_records(spark, data_dir, ["patients", "patient_conditions"])
    conditions = with_file_row_index(health_table(warehouse, "patient_conditions"))
    return episodes(
        conditions, health_table(warehouse, "patients"), death_overrides_stop
    )


def top_codes(conditions: DataFrame) -> DataFrame:
    """Return the top 15 conditions by episode count."""
    grouped = conditions.groupBy("condition_code", "description")
    counts = grouped.agg(
        F.count("*").alias("episodes"),
        F.count_distinct("patient_id").alias("patient_count"),
    )
    return top_k_rows(
        counts, [Desc("episodes"), "condition_code", "description"], 15
    ).select("place", *counts.columns)


def code_audit(conditions: DataFrame) -> DataFrame:
    """Return each description of the codes that occur more than once, flagging conflicts."""
    non_null_df = conditions.filter(F.col("condition_code").isNotNull())
    pair_counts = checkpoint(
        non_null_df.groupBy("condition_code", "description").agg(
            F.count("*").alias("episodes")
        )
    )
    code_aggs = {
        "code_episodes": F.sum("episodes"),
        "description_count": F.count("description"),
    }
    repeated_codes = with_aggregates(pair_counts, code_aggs, ["condition_code"]).filter(
        "code_episodes > 1"
    )
    label = concat_label(["condition_code", "description"], " - ")
    return repeated_codes.withColumns(
        {"has_conflict": F.col("description_count") > 1, "unified_label": label}
    )


def most_chronic_patients(episodes_df: DataFrame) -> DataFrame:
    """Return the top 10 patients by number of distinct chronic conditions."""
    chronic_episodes = episodes_df.filter(
        (F.col("days") >= CHRONIC_DAYS) & F.col("description").isNotNull()
    )
    grouped = chronic_episodes.groupBy(
        "patient_id", concat_label(["first_name", "last_name"], " ").alias("full_name")
    )
    counts = grouped.agg(F.count_distinct("description").alias("chronic_conditions"))
    return top_k_rows(counts, [Desc("chronic_conditions"), "patient_id"], 10).select(
        "place", *counts.columns
    )


def condition_top_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 15 conditions by episode count, with the number of distinct patients for each."""
    return top_codes(read_raw(spark, data_dir, "patient_conditions"))


def condition_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the descriptions of every code that occurs more than once, and flag codes with conflicting descriptions."""
    return code_audit(read_raw(spark, data_dir, "patient_conditions"))


def condition_durations(
    spark: SparkSession,
    data_dir: str,
    chronic_days: int = CHRONIC_DAYS,
    death_overrides_stop: bool = True,
) -> DataFrame:
    """Summarize each condition's duration, flagging it as chronic if the mean is at least ``chronic_days``."""
    return duration_report(
        _read_episodes(spark, data_dir, death_overrides_stop),
        ["description"],
        chronic_days,
    )


def chronic_top_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 10 patients by number of distinct chronic conditions."""
    return most_chronic_patients(_read_episodes(spark, data_dir))


def chronic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all conditions in one row: episode durations and counts of chronic episodes and affected patients."""
    return duration_report(_read_episodes(spark, data_dir), by=[])
