"""Readers and cleaning rules for the four store-entered sheets: sales, stores, events and holidays."""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import opening_hours, schedule_label
from tallyloom.functions.lookups import map_strict, recode
from tallyloom.functions.numbers import percent
from tallyloom.functions.text import normalize_text
from tallyloom.operators.cleaning import (
    deduplicate,
    drop_missing,
    clean_text_columns,
    update_where,
)
from tallyloom.operators.joins import SkewedKeys, skew_join
from tallyloom.operators.periods import count_open_intervals
from tallyloom.operators.quality import dependency_conflicts, assert_no_violations
from tallyloom.sources.store import open_run_store
from tallyloom.sources.tables import RAW_SCHEMAS, raw_path, read_raw

SHEET_TABLES = ("store_days", "stores", "store_events", "store_holidays")
SALES_MEASURES = (
    "units",
    "revenue",
    "skus_up",
    "skus_down",
    "price_rise",
    "price_fall",
)
STORE_MEASURES = ("productivity", "staff", "skus", "tills", "self_checkouts")
AREAS = {"region": "region_name", "city": "city"}
SECTION_KEY = ("section_id", "store")
HOLIDAY_KEY = ("store_id", "store", "holiday_date")

# Portuguese values used in the sheets for store status and yes/no flags.
OPEN = "aberto"
CLOSED = "fechado"
YES = "sim"
NO = "não"

# Map misspelled descriptions to their canonical spelling.
EVENT_SPELLINGS = {"invent": "Inventário", "vespera natal": "Véspera Natal"}
HOLIDAY_SPELLINGS = {
    "Dia de Ano Novo": "Ano Novo",
    "Dia de natal": "Natal",
    "Pascoa": "Páscoa",
}
# Correct dates for holidays that stores enter with the wrong date.
HOLIDAY_DATES = {
    "Corpo de Deus": (
        "2020-06-11",
        "2021-06-03",
        "2022-06-16",
        "2023-06-08",
        "2024-05-30",
    )
}
# Canonical holiday names by date, overriding the description entered by the store.
HOLIDAY_NAMES = {
    f"{year}-{day}": name
    for year in range(2020, 2025)
    for day, name in (("06-13", "Dia de Santo António"), ("06-24", "Dia de São João"))
}
MOVABLE_HOLIDAYS = ("Carnaval", "Sexta-Feira Santa", "Páscoa", "Corpo de Deus")
# The (month, day) pairs on which open/closed status is inferred from sales, overriding the entered status.
SALES_INFERRED_OPENING_DAYS = ((1, 1), (12, 25))


@dataclass(frozen=True)
class Sheets:
    """The raw sales, store, event and holiday sheets."""

    sales: DataFrame
    stores: DataFrame
    events: DataFrame
    holidays: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, sales: str, stores: str, events: str, holidays: str
    ) -> "Sheets":
        """Read four Parquet sources, each with its declared schema."""
        paths = zip(SHEET_TABLES, (sales, stores, events, holidays))
        return cls(
            *[
                spark.read.schema(RAW_SCHEMAS[table]).parquet(path)
                for table, path in paths
            ]
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Sheets":
        """Read the sheets from a directory of raw tables."""
        return cls.read(spark, *[raw_path(data_dir, table) for table in SHEET_TABLES])


@dataclass(frozen=True)
class HolidayCorrections:
    """Lookups used to correct the holiday sheet. Dates use the ``yyyy-MM-dd`` format."""

    dates: Mapping[str, Sequence[str]] = field(default_factory=HOLIDAY_DATES.copy)
    names: Mapping[str, str] = field(default_factory=HOLIDAY_NAMES.copy)
    spellings: Mapping[str, str] = field(default_factory=HOLIDAY_SPELLINGS.copy)
    movable: Sequence[str] = MOVABLE_HOLIDAYS
    decided_by_sales: Sequence[tuple[int, int]] = SALES_INFERRED_OPENING_DAYS


def clean_sheet(sheet: DataFrame) -> DataFrame:
    """Drop rows with missing values, clean text columns and deduplicate."""
    return clean_text_columns(drop_missing(sheet)).distinct()


def clean_stores(stores: DataFrame) -> DataFrame:
    """Clean the store sheet and add schedule, opening hours and self-checkout percentage columns."""
    return clean_sheet(stores).withColumns(
        {
            "schedule": schedule_label("opens_at", "closes_at"),
            "open_hours": opening_hours("opens_at", "closes_at"),
            "self_checkout_pct": percent(
                "self_checkouts",
                F.col("tills").cast("bigint") + F.col("self_checkouts"),
            ),
        }
    )


def find_skewed_stores(raw_sales: DataFrame) -> SkewedKeys:
    """Detect store keys with too many sales rows for one task, scanning only the store column without a shuffle."""
    return SkewedKeys(clean_text_columns(raw_sales.select("store")))


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Sum revenue per store and day."""
    return sales.groupBy("store", "sale_date").agg(F.sum("revenue").alias("revenue"))


def event_days(
    events: DataFrame, spellings: Mapping[str, str] = EVENT_SPELLINGS
) -> DataFrame:
    """Count distinct active events per store and day."""
    deduped = (
        clean_text_columns(drop_missing(events))
        .withColumn("description", recode("description", spellings))
        .distinct()
    )
    return count_open_intervals(
        deduped,
        ["store_id", "store"],
        "start_date",
        "end_date",
        "event_date",
        "event_count",
    )


def _matches_month_day(date_col: str, month_days: Sequence[tuple[int, int]]) -> Column:
    return (F.month(date_col) * 100 + F.day(date_col)).isin(
        [month * 100 + day for month, day in month_days]
    )


def clean_holidays(
    holidays: DataFrame,
    sales: DataFrame,
    corrections: HolidayCorrections = HolidayCorrections(),
) -> DataFrame:
    """Return one corrected row per store and holiday. Pass raw ``sales``, since any row shows the store was open."""
    description = F.col("description")
    holiday_date = F.col("holiday_date")
    rules = []
    for name, dates in corrections.dates.items():
        date_by_year = {
            date.year: date for date in map(datetime.date.fromisoformat, dates)
        }
        rules.append(
            (
                description == name,
                "holiday_date",
                map_strict(F.year(holiday_date), date_by_year),
            )
        )
    canonical_name = F.coalesce(
        map_strict(holiday_date.cast("string"), corrections.names), description
    )
    date_corrected = update_where(clean_text_columns(holidays), rules).withColumn(
        "description", canonical_name
    )
    normalized = date_corrected.withColumn(
        "description", recode(description, corrections.spellings)
    ).distinct()

    holiday_sales = sales.filter(
        _matches_month_day("sale_date", corrections.decided_by_sales)
    )
    open_days = clean_text_columns(
        holiday_sales.select("store", F.col("sale_date").alias("holiday_date"))
    ).distinct()
    joined = skew_join(
        normalized,
        open_days.withColumn("by_sales", F.lit(OPEN)),
        ["store", "holiday_date"],
        "left",
    )
    status = F.when(
        _matches_month_day("holiday_date", corrections.decided_by_sales),
        F.coalesce("by_sales", F.lit(CLOSED)),
    )
    corrected = joined.select(
        *HOLIDAY_KEY,
        description,
        status.otherwise(normalize_text("status")).alias("status"),
        F.when(description.isin(list(corrections.movable)), NO)
        .otherwise(YES)
        .alias("is_fixed"),
    )
    return deduplicate(drop_missing(corrected), HOLIDAY_KEY, ["description", "status"])


def holiday_conflicts(holidays: DataFrame) -> DataFrame:
    """Find store-days with conflicting holiday descriptions or store statuses."""
    normalized = clean_text_columns(drop_missing(holidays, HOLIDAY_KEY)).withColumn(
        "status", normalize_text("status")
    )
    return dependency_conflicts(normalized, HOLIDAY_KEY, ["description", "status"])


def retail_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active events (stocktakes, campaigns and building works) per store and day."""
    return event_days(read_raw(spark, data_dir, "store_events"))


def retail_holidays_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned holiday sheet and a report of conflicts in the raw data. Fail if any remain after cleaning."""
    raw_holidays, sales = (
        read_raw(spark, data_dir, table) for table in ("store_holidays", "store_days")
    )
    tables = {
        "holidays": clean_holidays(raw_holidays, sales),
        "holiday_conflicts": holiday_conflicts(raw_holidays),
    }
    holidays = open_run_store(spark, data_dir, output).publish(tables)["holidays"]
    assert_no_violations(
        holiday_conflicts(holidays), "Holidays still conflict after the repair"
    )
    return holidays
