"""Event frequency and holiday openings per store, and their effect on sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import indicator, alias_columns
from tallyloom.functions.numbers import percent
from tallyloom.operators.aggregates import per_entity_ratio, uplift, with_shares
from tallyloom.operators.cleaning import drop_missing, clean_text_columns
from tallyloom.operators.joins import skew_join, with_file_row_index
from tallyloom.operators.ranking import Desc, top_k_rows
from tallyloom.operators.reshape import melt
from tallyloom.plans.retail.mart import NO_HOLIDAY, STORE_DAY_KEY
from tallyloom.plans.retail.sheets import (
    AREAS,
    HOLIDAY_KEY,
    NO,
    OPEN,
    SECTION_KEY,
    YES,
    Sheets,
    clean_holidays,
    clean_stores,
)
from tallyloom.plans.retail.tables import RetailTables
from tallyloom.runtime import checkpoint, materialize, with_size_estimate


def _event_comparisons() -> dict[str, tuple[Column, Column]]:
    """Return (treatment, control) conditions: any events vs. none, and five or more events vs. one or two."""
    event_count = F.col("event_count")
    return {
        "event": (event_count > 0, event_count == 0),
        "event_intensity": (event_count >= 5, event_count.between(1, 2)),
    }


def retail_calendar_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure the uplift in a store's daily units sold from events and holidays."""
    status = F.col("holiday_status")
    fixed = F.col("holiday_fixed")
    comparisons = _event_comparisons() | {
        "open_holiday": (status == OPEN, status == NO_HOLIDAY),
        "fixed_holiday": (
            (status == OPEN) & (fixed == YES),
            (status == OPEN) & (fixed == NO),
        ),
    }
    mart = RetailTables(spark, data_dir, output).mart()
    return uplift(mart, "units", comparisons)


def store_event_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure event uplift per store, to avoid confounding from large stores holding more events."""
    mart = RetailTables(spark, data_dir, output).mart()
    return uplift(mart, "units", _event_comparisons(), by=["store"])


def retail_busiest_event_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the top 15 store trading days by number of active events, with units sold."""
    mart = RetailTables(spark, data_dir, output).mart()
    by_store_day = mart.filter("event_count > 0").groupBy("store", "sale_date")
    store_days = by_store_day.agg(
        F.max("event_count").alias("event_count"), F.sum("units").alias("units")
    )
    return top_k_rows(
        store_days, [Desc("event_count"), "store", "sale_date"], 15
    ).select("place", *store_days.columns)


def retail_area_calendar(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count trading-day events and holidays with sales by region and city, as totals, per-store averages and shares.

    A store-day with multiple rows is counted once.
    """
    counts = {
        "events": F.max("event_count"),
        "holidays": F.max(indicator(F.col("holiday") != NO_HOLIDAY)),
    }
    matched_sales = drop_missing(
        RetailTables(spark, data_dir, output).mart(), ["store_id"]
    )
    store_days = matched_sales.groupBy("store", *AREAS.values(), "sale_date").agg(
        *alias_columns(counts)
    )
    stores = store_days.groupBy("store", *AREAS.values()).agg(
        *[F.sum(name).alias(name) for name in counts]
    )
    unpivoted = melt(stores, ["store", *counts], AREAS, "area_kind", "area")
    areas = checkpoint(
        per_entity_ratio(
            unpivoted, ["area_kind", "area"], list(counts), "store", "store_count"
        )
    )
    return with_shares(
        areas, {f"{name}_pct": name for name in counts}, by=["area_kind"]
    )


def retail_holiday_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number and percentage of each store's holidays on which it had sales."""
    sheets = Sheets.in_folder(spark, data_dir)
    holidays = materialize(clean_holidays(sheets.holidays, sheets.sales))
    # Few dates are holidays, so a semi join drops most sales rows before text cleaning and shuffling.
    holiday_dates = with_size_estimate(
        holidays.select(F.col("holiday_date").alias("sale_date")).distinct()
    )
    sales = drop_missing(sheets.sales).select(*SECTION_KEY, "sale_date")
    holiday_sales = skew_join(
        with_file_row_index(sales), holiday_dates, ["sale_date"], "left_semi"
    ).select(*sales.columns)
    matched_sales = (
        clean_text_columns(holiday_sales)
        .distinct()
        .join(clean_stores(sheets.stores), list(SECTION_KEY))
    )
    trading_days = matched_sales.select(*STORE_DAY_KEY).toDF(*HOLIDAY_KEY).distinct()
    flagged_holidays = holidays.join(
        trading_days.withColumn("did_trade", F.lit(True)), list(HOLIDAY_KEY), "left"
    )
    stores = flagged_holidays.groupBy("store_id", "store").agg(
        F.count("*").alias("holidays"),
        F.count("did_trade").alias("traded"),
        F.count_distinct(F.when(F.col("did_trade"), F.col("description"))).alias(
            "traded_names"
        ),
    )
    return stores.withColumn("opening_pct", percent("traded", "holidays"))
