"""Combine and clean quarterly trip exports into a single table of valid trips."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import duration, weekday_name
from tallyloom.functions.lookups import recode
from tallyloom.operators.cleaning import (
    is_complete,
    nan_to_null,
    normalize_columns,
    clean_text_columns,
)
from tallyloom.operators.quality import (
    dependency_conflicts,
    duplicate_summary,
    list_violations,
    null_counts,
)
from tallyloom.operators.reshape import group_in_key_slices, stack, union_harmonized
from tallyloom.runtime import run_concurrently
from tallyloom.sources.delimited import read_csv
from tallyloom.sources.store import open_run_store, read_stored_table
from tallyloom.sources.tables import raw_schema, read_raw

TRIPS_TABLE = "trips"
TRIP_YEAR = 2019
YOUNGEST_RIDER, OLDEST_RIDER = 6, 94
RIDER_TYPES = {"Subscriber": "Member", "Customer": "Casual Rider"}
# Some quarterly exports add this prefix to every header.
HEADER_PREFIX = "01 - Rental Details "
TRIP_COLUMNS = (
    *(
        "start_time",
        "end_time",
        "bike_id",
        "from_station_id",
        "from_station_name",
        "to_station_id",
        "to_station_name",
    ),
    *("user_type", "gender", "age", "ride_minutes", "day_of_week"),
)


def read_quarters(
    spark: SparkSession,
    export_paths: Mapping[int, str],
    header_aliases: Mapping[str, str] | None = None,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Union quarterly CSV exports by column name, tagging each row with its ``source_quarter``.

    ``header_aliases`` maps non-standard headers to column names; the default strips ``HEADER_PREFIX``.
    ``line_breaks`` specifies whether the files contain multiline values.
    """
    schema = raw_schema("bike_trips")
    header_aliases = header_aliases or {
        HEADER_PREFIX + name: name for name in schema.names
    }
    read_export = partial(
        read_csv, spark, schema=schema, aliases=header_aliases, line_breaks=line_breaks
    )
    quarters = dict(
        zip(export_paths, run_concurrently(spark, read_export, export_paths.values()))
    )
    trips = union_harmonized(quarters, header_aliases, "source_quarter").select(
        "source_quarter", *schema.names
    )
    return normalize_columns(
        nan_to_null(trips), {"trip_duration": "trip_duration_seconds"}
    )


def trip_rules() -> dict[str, Column]:
    """Return validation rules for raw trips by name. Each predicate is true when its rule is violated."""
    age = TRIP_YEAR - F.col("birth_year")
    return {
        "trip_ends_before_start": F.col("end_time") < F.col("start_time"),
        "trip_start_year": F.year("start_time") != TRIP_YEAR,
        "trip_end_year": F.col("end_time").isNull()
        | ~F.year("end_time").isin(TRIP_YEAR, TRIP_YEAR + 1),
        "rider_age": ~F.isnan(age)
        & ((age < YOUNGEST_RIDER) | (age >= OLDEST_RIDER + 1)),
    }


def trip_outcome(raw_df: DataFrame) -> Column:
    """Return 'kept' or each row's first rejection reason: 'incomplete', 'ends_before_start' or 'bad_age'."""
    rules = trip_rules()
    return (
        F.when(~is_complete(raw_df), "incomplete")
        .when(rules["trip_ends_before_start"], "ends_before_start")
        .when(rules["rider_age"], "bad_age")
        .otherwise("kept")
    )


def valid_trips(raw_df: DataFrame, columns: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Clean and deduplicate valid trips, adding derived columns. Only ``trip_id`` and ``columns`` are shuffled."""
    derived_cols = {
        "user_type": recode("user_type", RIDER_TYPES),
        "age": (TRIP_YEAR - F.col("birth_year")).try_cast("int"),
        "ride_minutes": duration("start_time", "end_time"),
        "day_of_week": weekday_name("start_time"),
    }

    def clean_and_deduplicate(valid_df: DataFrame) -> DataFrame:
        return (
            clean_text_columns(valid_df)
            .withColumns(derived_cols)
            .select("trip_id", *columns)
            .distinct()
        )

    return group_in_key_slices(
        raw_df.filter(trip_outcome(raw_df) == "kept"),
        ["trip_id"],
        clean_and_deduplicate,
    )


def read_trips(
    spark: SparkSession, data_dir: str, output: str | None, *columns: str
) -> DataFrame:
    """Read selected columns of the :func:`trips_clean` table in ``output``, falling back to cleaning the raw trips."""
    stored_df = read_stored_table(spark, data_dir, output, TRIPS_TABLE)
    if stored_df is not None:
        return stored_df.select("trip_id", *columns)
    return valid_trips(read_raw(spark, data_dir, "bike_trips"), columns)


def trips_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish valid trips with ride duration, weekday and rider age, plus data quality reports on the raw trips."""
    raw_df = read_raw(spark, data_dir, "bike_trips")
    tables = {
        TRIPS_TABLE: valid_trips(raw_df),
        "trip_nulls": null_counts(raw_df),
        "trip_duplicates": duplicate_summary(raw_df),
        "trip_violations": list_violations(raw_df, trip_rules()),
    }
    return open_run_store(spark, data_dir, output).publish(tables)[TRIPS_TABLE]


def trips_renamed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station IDs with multiple names after text cleaning. Rankings grouped by name would split these stations."""
    endpoints = {
        end: {"station_id": f"{end}_station_id", "name": f"{end}_station_name"}
        for end in ("from", "to")
    }
    stations = (
        stack(read_raw(spark, data_dir, "bike_trips"), [], "end", endpoints)
        .drop("end")
        .dropna()
        .distinct()
    )
    return dependency_conflicts(
        clean_text_columns(stations), ["station_id"], ["name"]
    ).toDF("station_id", "name_count")
