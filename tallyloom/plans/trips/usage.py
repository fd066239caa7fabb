"""Usage reports on trip times, stations and durations for members and casual riders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import WEEKDAY_NAMES, date_part
from tallyloom.functions.numbers import percent_change
from tallyloom.operators.aggregates import (
    modes,
    ratio_of_sums,
    value_counts,
    with_shares,
)
from tallyloom.operators.charts import histogram
from tallyloom.operators.cleaning import filter_range
from tallyloom.operators.periods import calendar_profile
from tallyloom.operators.quantiles import approx_quantiles, box_stats
from tallyloom.operators.ranking import Desc, top_k_per_group
from tallyloom.operators.reshape import melt, pivot_wide, stack
from tallyloom.plans.trips.cleaning import read_trips
from tallyloom.runtime import checkpoint

RIDER_COLUMNS = ("user_type", "gender")


def trips_hour_weekday_usage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count trip starts and ends by rider type and hour, pivoted by weekday."""
    trips = read_trips(spark, data_dir, output, "user_type", "start_time", "end_time")
    events = melt(
        trips,
        ["user_type"],
        {"start": "start_time", "end": "end_time"},
        "edge",
        "moment",
    )
    date_parts = {"hour_of_day": "hour", "weekday": "weekday"}
    counts = calendar_profile(
        events, "moment", date_parts, {"trips": F.count("*")}, ["user_type", "edge"]
    )
    index_cols = ["user_type", "edge", "hour_of_day"]
    weekdays = [name.lower() for name in WEEKDAY_NAMES]
    pivoted = pivot_wide(
        counts, index_cols, "weekday", "trips", dict(enumerate(weekdays, start=1))
    )
    return pivoted.select(
        *index_cols,
        sum(F.zeroifnull(day) for day in weekdays).alias("trips"),
        *weekdays,
    )


def trips_weekend_effect(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare weekends with weekdays by mean trips per day of week and mean ride duration, per rider type."""
    trips = read_trips(
        spark, data_dir, output, "user_type", "start_time", "ride_minutes"
    )
    date_parts = {"weekday": "weekday", "is_weekend": "is_weekend"}
    agg_exprs = {"trips": F.count("*"), "minutes": F.sum("ride_minutes")}
    day_totals = calendar_profile(
        trips, "start_time", date_parts, agg_exprs, ["user_type"]
    )
    day_filters = (~F.col("is_weekend"), F.col("is_weekend"))
    means = {
        "trips": [F.avg(F.when(cond, F.col("trips"))) for cond in day_filters],
        "minutes": [
            ratio_of_sums(F.when(cond, F.col("minutes")), F.when(cond, F.col("trips")))
            for cond in day_filters
        ],
    }
    metrics = [F.sum("trips").alias("trips")]
    for name, (weekday, weekend) in means.items():
        change = percent_change(weekend, weekday).alias(f"{name}_change_pct")
        metrics += [
            weekday.alias(f"weekday_{name}"),
            weekend.alias(f"weekend_{name}"),
            change,
        ]
    return day_totals.groupBy("user_type").agg(*metrics)


def trips_top_stations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the top ten start and end stations by trip count, per rider type and gender."""
    station_cols = {"start": "from_station_name", "end": "to_station_name"}
    trips = read_trips(spark, data_dir, output, *RIDER_COLUMNS, *station_cols.values())
    counts = value_counts(trips, station_cols, RIDER_COLUMNS).toDF(
        *RIDER_COLUMNS, "edge", "station", "trips"
    )
    top_stations = top_k_per_group(
        counts, [*RIDER_COLUMNS, "edge"], [Desc("trips"), "station"], 10
    )
    return top_stations.select(*RIDER_COLUMNS, "edge", "place", "station", "trips")


def trips_duration_histogram(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute a 20-bin histogram of duration in whole minutes for rides of up to an hour, per rider type."""
    short_trips = filter_range(
        read_trips(spark, data_dir, output, "user_type", "ride_minutes"),
        {"ride_minutes": (None, 60)},
    )
    durations = short_trips.withColumn("minutes", F.floor("ride_minutes"))
    return histogram(
        durations, ["minutes"], bins=20, by=["user_type"], name="trips"
    ).drop("measure", "upper_edge")


def trips_rider_modes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the most common age, ride duration, weekday and start hour per rider type and gender."""
    attributes = {
        "age": "age",
        "minutes": F.floor("ride_minutes"),
        "weekday": date_part("start_time", "weekday"),
        "hour": date_part("start_time", "hour"),
    }
    trips = read_trips(
        spark, data_dir, output, *RIDER_COLUMNS, "age", "ride_minutes", "start_time"
    )
    return modes(trips, attributes, RIDER_COLUMNS, "trips").withColumnRenamed(
        "level", "mode_value"
    )


def trips_duration_quantiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute approximate ride duration quartiles per rider type, with a rank error of at most 0.01%."""
    percentiles = (25, 50, 75)
    rider_stats = (
        read_trips(spark, data_dir, output, "user_type", "ride_minutes")
        .groupBy("user_type")
        .agg(
            F.count("*").alias("trips"),
            approx_quantiles("ride_minutes", [pct / 100 for pct in percentiles]).alias(
                "found"
            ),
        )
    )
    quartiles = {
        pct: {"ride_minutes": F.col("found")[i]} for i, pct in enumerate(percentiles)
    }
    stacked = stack(rider_stats, ["user_type", "trips"], "percent_point", quartiles)
    return stacked.select("user_type", "percent_point", "trips", "ride_minutes")


def trips_rider_boxes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute box plot statistics for age and ride duration per rider type, with exact quartiles and outlier counts."""
    trips = read_trips(spark, data_dir, output, "user_type", "age", "ride_minutes")
    return box_stats(trips, ["age", "ride_minutes"], by=["user_type"])


def trips_rider_mix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Break down each rider type's trips by gender, age and weekday, with the mean ride duration per group."""
    attributes = {
        name: F.col(name).cast("string") for name in ("gender", "age", "day_of_week")
    }
    trips = read_trips(
        spark, data_dir, output, "user_type", "ride_minutes", *attributes
    )
    levels = melt(
        trips, ["user_type", "ride_minutes"], attributes, "attribute", "level"
    )
    level_stats = levels.groupBy("user_type", "attribute", "level").agg(
        F.count("*").alias("trips"), F.avg("ride_minutes").alias("mean_minutes")
    )
    return with_shares(
        checkpoint(level_stats), {"share_pct": "trips"}, by=["user_type", "attribute"]
    )
