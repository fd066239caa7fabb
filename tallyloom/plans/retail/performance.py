"""Sales trends over time and breakdowns by store, city and region."""

import operator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import date_part
from tallyloom.functions.numbers import round_to
from tallyloom.operators.aggregates import per_entity_ratio, with_shares
from tallyloom.operators.cleaning import filter_by_aggregate
from tallyloom.operators.periods import pct_change, period_window
from tallyloom.operators.ranking import (
    Desc,
    rows_at_group_max,
    sort_keys,
    top_and_bottom,
    top_k_per_group,
    top_k_rows,
    with_row_number,
)
from tallyloom.operators.reshape import melt, stack, union_labelled
from tallyloom.plans.retail.sheets import AREAS, daily_revenue
from tallyloom.plans.retail.tables import RetailTables
from tallyloom.runtime import checkpoint, materialize

TOTALS = ("revenue", "units")
# Christmas sales dominate the top-day rankings, so each is also computed with this month excluded.
PEAK_MONTH = 12


def _section_years(tables: RetailTables) -> DataFrame:
    return tables.section_totals(TOTALS, {"sale_year": F.year("sale_date")})


def _annual_performance(sales: DataFrame, by: list[str]) -> DataFrame:
    yearly_totals = per_entity_ratio(
        sales, [*by, "sale_year"], TOTALS, "store", "active_stores"
    )
    growth = {
        "revenue_growth_pct": "revenue",
        "units_growth_pct": "units",
        "stores_growth_pct": "active_stores",
    }
    return pct_change(yearly_totals, ["sale_year"], growth, by)


def retail_annual_performance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each region's yearly revenue, units and active stores, per store and as growth on the year before."""
    return _annual_performance(
        _section_years(RetailTables(spark, data_dir, output)), ["region_name"]
    )


def retail_chain_years(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report chain-wide yearly revenue, units and active stores, with per-store averages and year-over-year growth.

    Includes sales with no match in the store sheet.
    """
    sales = RetailTables(spark, data_dir, output).sales()
    return _annual_performance(sales.withColumn("sale_year", F.year("sale_date")), [])


def city_annual_performance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report yearly revenue, units and active stores by city, with per-store averages and year-over-year growth."""
    return _annual_performance(
        _section_years(RetailTables(spark, data_dir, output)), ["city"]
    )


def _month_columns() -> dict[str, Column]:
    return {"sale_year": F.year("sale_date"), "sale_month": F.month("sale_date")}


def _monthly_trend(sales: DataFrame, by: list[str]) -> DataFrame:
    monthly_totals = per_entity_ratio(
        sales, [*by, *_month_columns()], TOTALS, "store", "active_stores"
    )
    prior_year_window = period_window([*by, "sale_month"], ["sale_year"]).rangeBetween(
        -1, -1
    )
    prior_year_cols = [
        F.max(measure).over(prior_year_window).alias(f"{measure}_year_before")
        for measure in TOTALS
    ]
    return monthly_totals.select(
        *by, *_month_columns(), *TOTALS, "active_stores", *prior_year_cols
    )


def retail_monthly_trend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare monthly revenue and units with the same month of the prior year."""
    sales = RetailTables(spark, data_dir, output).sales()
    return _monthly_trend(sales.withColumns(_month_columns()), [])


def city_monthly_trend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each city's monthly revenue and units with the same month of the prior year."""
    sections = RetailTables(spark, data_dir, output).section_totals(
        TOTALS, _month_columns()
    )
    return _monthly_trend(sections, ["city"])


def _rounded_totals() -> list[Column]:
    """Return sums rounded to two decimals, so floating-point summation order does not affect rankings."""
    return [round_to(F.sum(measure), 2).alias(measure) for measure in TOTALS]


def _with_and_without_december(df: DataFrame) -> DataFrame:
    scopes = {
        "all": {"counts": F.lit(True)},
        "no_december": {"counts": F.month("sale_date") != PEAK_MONTH},
    }
    return (
        stack(df, df.columns, "scope", scopes)
        .filter("counts")
        .select("scope", *df.columns)
    )


def _store_totals(tables: RetailTables, area_col: str) -> DataFrame:
    totals = (
        tables.section_totals(TOTALS).groupBy(area_col, "store").agg(*_rounded_totals())
    )
    return melt(totals, [area_col, "store"], TOTALS, value="total")


def retail_store_leaderboards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the top and bottom 10 stores by revenue and by units."""
    totals = _store_totals(RetailTables(spark, data_dir, output), "region_name")
    rankings = top_and_bottom(
        totals, ["measure"], "total", ["store", "region_name"], 10
    )
    return rankings.select("measure", "side", "place", "store", "region_name", "total")


def city_store_rankings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List each city's top and bottom 5 stores by revenue and by units."""
    totals = _store_totals(RetailTables(spark, data_dir, output), "city")
    rankings = top_and_bottom(totals, ["city", "measure"], "total", ["store"], 5)
    return rankings.select("city", "measure", "side", "place", "store", "total")


def retail_record_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find each store's highest-revenue day, with and without December, and rank those days by revenue."""
    sales = RetailTables(spark, data_dir, output).sales()
    store_days = daily_revenue(sales).withColumn("revenue", round_to("revenue", 2))
    peak_days = rows_at_group_max(
        _with_and_without_december(store_days), ["scope", "store"], "revenue"
    )
    return with_row_number(
        peak_days, [Desc("revenue"), "store", "sale_date"], "place", by=["scope"]
    )


def retail_area_shares(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report store count, revenue and units by region and by city, with each area's share of revenue and units."""
    sections = RetailTables(spark, data_dir, output).section_totals(TOTALS)
    unpivoted = melt(sections, ["store", *TOTALS], AREAS, "area_kind", "area")
    areas = per_entity_ratio(
        unpivoted, ["area_kind", "area"], TOTALS, "store", "store_count"
    )
    areas = checkpoint(areas.select("area_kind", "area", "store_count", *TOTALS))
    return with_shares(
        areas, {f"{measure}_pct": measure for measure in TOTALS}, by=["area_kind"]
    )


def retail_extreme_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the top and bottom 10 sales rows by revenue and by number of SKUs repriced up or down."""
    measures = ("revenue", "skus_up", "skus_down")
    sales = materialize(
        RetailTables(spark, data_dir, output)
        .sales()
        .select("store", "sale_date", *measures)
    )
    order = [Desc("measure_value"), "store", "sale_date"]

    def get_extreme_rows(measure: str) -> DataFrame:
        df = sales.select("store", "sale_date", F.col(measure).alias("measure_value"))
        rows_by_side = {
            "head": top_k_rows(df, order, 10),
            "tail": top_k_rows(df, order, 10, from_end=True),
        }
        return union_labelled(rows_by_side, "side")

    extremes = union_labelled(
        {measure: get_extreme_rows(measure) for measure in measures}, "measure"
    )
    return extremes.select(
        "measure", "side", "place", "store", "sale_date", "measure_value"
    )


def retail_above_average_stores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the stores whose mean daily revenue is at or above the average across stores."""
    sales = RetailTables(spark, data_dir, output).sales()
    stores = (
        daily_revenue(sales)
        .groupBy("store")
        .agg(F.avg("revenue").alias("mean_revenue"))
    )
    return filter_by_aggregate(checkpoint(stores), "mean_revenue", operator.ge, F.avg)


def retail_peak_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the top 10 days by chain-wide revenue and by units, with and without December."""
    sales = RetailTables(spark, data_dir, output).sales()
    daily_totals = sales.groupBy("sale_date").agg(*_rounded_totals())
    scoped_totals = _with_and_without_december(
        melt(daily_totals, ["sale_date"], TOTALS, value="total")
    )
    peak_days = top_k_per_group(
        scoped_totals, ["measure", "scope"], [Desc("total"), "sale_date"], 10
    )
    return peak_days.select("measure", "scope", "place", "sale_date", "total")


def city_peak_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List each city's top 15 days by revenue, with and without December, and its bottom 15 days."""
    sections = RetailTables(spark, data_dir, output).section_totals(
        ["revenue"], {"sale_date": "sale_date"}
    )
    daily_totals = sections.groupBy("city", "sale_date").agg(
        round_to(F.sum("revenue"), 2).alias("revenue")
    )
    revenue = F.col("revenue")
    is_off_peak = F.month("sale_date") != PEAK_MONTH
    scores = {
        "best": revenue,
        "best_no_december": F.when(is_off_peak, revenue),
        "worst": -revenue,
    }
    scored_days = melt(
        daily_totals, daily_totals.columns, scores, "ranking", "merit"
    ).dropna(subset=["merit"])
    ranked_days = top_k_per_group(
        scored_days, ["city", "ranking"], [Desc("merit"), "sale_date"], 15
    )
    return ranked_days.select("city", "ranking", "place", "sale_date", "revenue")


def city_weekly_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum each city's revenue and units per ISO week, and rank its weeks by revenue."""
    week_cols = {
        part: date_part("sale_date", part) for part in ("iso_year", "iso_week")
    }
    sections = RetailTables(spark, data_dir, output).section_totals(TOTALS, week_cols)
    weekly_totals = sections.groupBy("city", *week_cols).agg(
        round_to(F.sum("revenue"), 2).alias("revenue"), F.sum("units").alias("units")
    )
    # Each city has one row per week, so window partitions stay small regardless of sales volume.
    rank_window = Window.partitionBy("city").orderBy(
        *sort_keys([Desc("revenue"), *week_cols])
    )
    return weekly_totals.withColumn("place", F.row_number().over(rank_window))
