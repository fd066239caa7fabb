"""Streaming bike trip jobs: validation and hourly departure counts per station.

Duplicates may arrive in any micro-batch and trips may be weeks late, so both jobs keep every trip ID in state and use
no watermark. Partial aggregation before the shuffle limits skew from busy stations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.dates import hour_floor
from tallyloom.functions.text import clean_whitespace
from tallyloom.plans.trips.cleaning import trip_outcome
from tallyloom.sources.tables import RAW_SCHEMAS
from tallyloom.streaming.arrivals import FileStreamSource
from tallyloom.streaming.copies import deduplicate_stream
from tallyloom.streaming.upserts import UpsertTable


def start_trip_intake(
    spark: SparkSession, arrivals: FileStreamSource, output: str
) -> StreamingQuery:
    """Start a query that appends each trip once, with its validation outcome, as either accepted or quarantined.

    Both outputs are partitions of one file sink, so each micro-batch commits to them atomically.
    """
    trips = deduplicate_stream(arrivals.read(spark, "bike_trips"), "trip_id")
    validated = trips.withColumn("outcome", trip_outcome(trips))
    routed = validated.withColumn(
        "area", F.when(F.col("outcome") == "kept", "kept").otherwise("quarantine")
    )
    writer = (
        routed.writeStream.format("parquet")
        .partitionBy("area")
        .option("path", f"{output}/trips")
    )
    return arrivals.start(spark, writer, output)


def _read_stored_trips(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(
        RAW_SCHEMAS["bike_trips"] + ", outcome string, area string"
    ).parquet(f"{output}/trips")


def read_accepted_trips(spark: SparkSession, output: str) -> DataFrame:
    """Read the ingested trips that passed validation."""
    return (
        _read_stored_trips(spark, output)
        .filter(F.col("area") == "kept")
        .drop("area", "outcome")
    )


def read_quarantined_trips(spark: SparkSession, output: str) -> DataFrame:
    """Read the ingested trips that failed validation, with the rejection reason in ``outcome``."""
    return (
        _read_stored_trips(spark, output)
        .filter(F.col("area") == "quarantine")
        .drop("area")
    )


def daily_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Count stored trips by start date and validation outcome."""
    start_date = F.col("start_time").cast("date").alias("start_date")
    return (
        _read_stored_trips(spark, output)
        .groupBy(start_date, "outcome")
        .agg(F.count("*").alias("trips"))
    )


def station_hours(spark: SparkSession, output: str) -> UpsertTable:
    """Return the upsert table that stores hourly departure counts per station."""
    return UpsertTable(
        spark, f"{output}/station_hours", ["from_station_id", "hour_start"]
    )


def start_station_hours(
    spark: SparkSession, arrivals: FileStreamSource, output: str
) -> StreamingQuery:
    """Start a query that maintains total, member and casual departure counts per station and clock hour."""
    rider_type = clean_whitespace("user_type").alias("rider")
    departures = (
        arrivals.read(spark, "bike_trips")
        .filter(F.col("from_station_id").isNotNull())
        .select(
            "trip_id",
            "from_station_id",
            hour_floor("start_time").alias("hour_start"),
            rider_type,
        )
    )
    counts = (
        deduplicate_stream(departures, "trip_id")
        .groupBy("from_station_id", "hour_start")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("rider") == "Subscriber").alias("member_trips"),
            F.count_if(F.col("rider") == "Customer").alias("casual_trips"),
        )
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(
        station_hours(spark, output).upsert
    )
    return arrivals.start(spark, writer, output)
