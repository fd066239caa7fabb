"""Patient demographics and age reports."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import age_years
from tallyloom.functions.numbers import percent
from tallyloom.operators.aggregates import value_counts
from tallyloom.operators.charts import histogram
from tallyloom.operators.joins import with_aggregates
from tallyloom.operators.quantiles import approx_quantiles
from tallyloom.runtime import checkpoint
from tallyloom.sources.tables import read_raw

# As-of date for calculating the age of living patients.
AGE_REFERENCE_DATE = datetime.date(2020, 4, 5)


def patient_ages(
    patients: DataFrame, as_of: datetime.date = AGE_REFERENCE_DATE
) -> DataFrame:
    """Compute the ``age`` at death, or on ``as_of`` if living, of every patient with a birth date."""
    with_birth_date = patients.filter(F.col("birth_date").isNotNull())
    return with_birth_date.select(
        "patient_id", age_years("birth_date", "death_date", as_of).alias("age")
    )


def demographics(patients: DataFrame) -> DataFrame:
    """Compute the patient count and percentage for each gender, ethnicity and race."""
    level_counts = checkpoint(
        value_counts(
            patients,
            ["gender", "ethnicity", "race"],
            name="patient_count",
            dropna=False,
        )
    )
    count = F.col("patient_count")
    count_aggs = {
        "everyone": F.sum(count),
        "largest": F.max(count),
        "smallest": F.min(count),
    }
    return with_aggregates(level_counts, count_aggs, ["attribute"]).select(
        *level_counts.columns,
        percent(count, "everyone").alias("share_pct"),
        (count == F.col("largest")).alias("is_largest"),
        (count == F.col("smallest")).alias("is_smallest"),
    )


def age_summary(patients: DataFrame) -> DataFrame:
    """Return one row with the patient count and the minimum, maximum, mean and approximate median age."""
    return patient_ages(patients).agg(
        F.count("*").alias("patient_count"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.avg("age").alias("mean_age"),
        approx_quantiles("age", [0.5])[0].alias("median_age"),
    )


def age_histogram(patients: DataFrame) -> DataFrame:
    """Compute a 100-bin histogram of patient ages."""
    return histogram(
        patient_ages(patients), ["age"], bins=100, name="patient_count"
    ).drop("measure")


def patient_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by gender, ethnicity and race, and flag the largest and smallest groups. Nulls form a group."""
    return demographics(read_raw(spark, data_dir, "patients"))


def patient_age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize patient ages. The median is approximate, with a rank error of at most 0.01%."""
    return age_summary(read_raw(spark, data_dir, "patients"))


def patient_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients in 100 equal-width age bins."""
    return age_histogram(read_raw(spark, data_dir, "patients"))
