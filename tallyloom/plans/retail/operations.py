"""Store staffing, checkout, schedule and pricing metrics, and their correlation with performance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import percent
from tallyloom.operators.aggregates import correlations, ratio_of_sums
from tallyloom.operators.cleaning import drop_missing, clean_text_columns
from tallyloom.operators.ranking import Desc, rank_join, top_and_bottom, with_row_number
from tallyloom.operators.reshape import melt
from tallyloom.plans.retail.sheets import STORE_MEASURES
from tallyloom.plans.retail.tables import RetailTables
from tallyloom.runtime import checkpoint
from tallyloom.sources.tables import read_raw

# Maps each outcome column to its candidate explanatory columns.
CORRELATION_DRIVERS = {
    "productivity": ("tills", "self_checkouts", "staff", "self_checkout_pct"),
    "units": ("revenue", "skus", "skus_up", "skus_down"),
}


def retail_staffing_gap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each store's headcount with that expected for its revenue rank; a negative gap means understaffing."""
    aggregations = [
        ratio_of_sums("revenue", "days").alias("mean_revenue"),
        F.max("staff").alias("staff"),
    ]
    sections = RetailTables(spark, data_dir, output).section_totals(["revenue"])
    stores = checkpoint(sections.groupBy("store").agg(*aggregations))
    headcounts = stores.select(
        F.col("staff").alias("expected_staff"), F.col("store").alias("team")
    )
    joined = rank_join(
        stores,
        headcounts,
        [Desc("mean_revenue"), "store"],
        [Desc("expected_staff"), "team"],
    )
    gap = F.col("staff").cast("bigint") - F.col("expected_staff")
    return joined.select(
        "store", "place", "mean_revenue", "staff", "expected_staff", gap.alias("gap")
    )


def _aggregate_store_attributes(
    sections: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sections to store level for stores with sales, taking the maximum of each attribute."""
    return sections.groupBy(*by, "store").agg(
        *[F.max(name).alias(name) for name in STORE_MEASURES]
    )


def _summarize_operations(sections: DataFrame, by: str) -> DataFrame:
    self_checkouts = F.col("self_checkouts")
    productivity = F.col("productivity")
    return (
        _aggregate_store_attributes(sections, [by])
        .groupBy(by)
        .agg(
            F.count("*").alias("store_count"),
            *[F.sum(name).alias(name) for name in ("staff", "tills", "self_checkouts")],
            F.sum_distinct("skus").alias("distinct_skus_sum"),
            percent(
                F.sum(self_checkouts), F.sum("tills") + F.sum(self_checkouts)
            ).alias("self_checkout_pct"),
            F.avg(F.when(self_checkouts > 0, productivity)).alias(
                "productivity_with_self"
            ),
            F.avg(F.when(self_checkouts == 0, productivity)).alias(
                "productivity_without_self"
            ),
        )
    )


def retail_store_operations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report staff, product range, checkout mix and productivity per region, counting each active store once."""
    sections = RetailTables(spark, data_dir, output).section_totals()
    return _summarize_operations(sections, "region_name")


def city_store_operations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report staff, product range, checkout mix and productivity per city, counting each active store once."""
    sections = RetailTables(spark, data_dir, output).section_totals()
    return _summarize_operations(sections, "city")


def retail_yearly_operations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report staff, product range, checkout mix and productivity for the stores active in each year."""
    sections = RetailTables(spark, data_dir, output).section_totals(
        by={"sale_year": F.year("sale_date")}
    )
    return _summarize_operations(sections, "sale_year")


def store_checkout_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all named stores by self-checkout percentage, with nulls last."""
    share = percent(
        "self_checkouts", F.col("tills").cast("bigint") + F.col("self_checkouts")
    )
    sheet = clean_text_columns(
        drop_missing(read_raw(spark, data_dir, "stores"), ["store"])
    )
    stores = sheet.groupBy("store").agg(
        *[F.max(name).alias(name) for name in ("tills", "self_checkouts")]
    )
    checkout_mix = stores.select(
        "store", "tills", "self_checkouts", share.alias("self_checkout_pct")
    )
    return with_row_number(checkout_mix, [Desc("self_checkout_pct"), "store"], "place")


def retail_attribute_leaderboards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the top and bottom 10 stores by productivity, staff, SKUs, tills and self-checkouts.

    Zero productivity means the value was not recorded, so an additional productivity ranking excludes those stores.
    """
    measures = {name: name for name in STORE_MEASURES} | {
        "recorded_productivity": F.nullifzero("productivity")
    }
    sections = RetailTables(spark, data_dir, output).section_totals()
    stores = _aggregate_store_attributes(sections)
    unpivoted = melt(stores, ["store"], measures, value="measure_value").dropna()
    rankings = top_and_bottom(unpivoted, ["measure"], "measure_value", ["store"], 10)
    return rankings.select("measure", "side", "place", "store", "measure_value")


def retail_schedule_performance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare mean daily revenue, units and productivity across opening schedules."""
    sections = RetailTables(spark, data_dir, output).section_totals(
        ["revenue", "units"]
    )
    return sections.groupBy("schedule", "open_hours").agg(
        F.count_distinct("store").alias("store_count"),
        F.sum("days").alias("day_count"),
        ratio_of_sums("revenue", "days").alias("mean_revenue"),
        ratio_of_sums("units", "days").alias("mean_units"),
        ratio_of_sums(F.col("productivity") * F.col("days"), "days").alias(
            "mean_productivity"
        ),
    )


def retail_driver_correlations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Correlate productivity with staff and checkouts, and units sold with revenue, SKU count and repricing."""
    pairs = [
        (outcome, driver)
        for outcome, drivers in CORRELATION_DRIVERS.items()
        for driver in drivers
    ]
    sales = RetailTables(spark, data_dir, output).matched_sales()
    pair_correlations = correlations(sales, pairs)
    return pair_correlations.withColumnsRenamed(
        {"first_column": "outcome", "second_column": "driver"}
    )
