"""Frequency and size of price changes by region, store and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import percent
from tallyloom.operators.aggregates import ratio_of_sums
from tallyloom.operators.charts import histogram
from tallyloom.plans.retail.tables import RetailTables

# Maps each mean price change column to the column counting the SKUs it was averaged over.
PRICE_CHANGE_COLUMNS = {"price_rise": "skus_up", "price_fall": "skus_down"}


def _price_movements(tables: RetailTables, by: str) -> DataFrame:
    sections = tables.section_totals(
        [*PRICE_CHANGE_COLUMNS, *PRICE_CHANGE_COLUMNS.values()]
    )
    skus_up = F.sum("skus_up")
    skus_down = F.sum("skus_down")
    sku_days = F.sum(F.col("skus").cast("double") * F.col("days"))
    return sections.groupBy(by).agg(
        skus_up.alias("skus_up"),
        skus_down.alias("skus_down"),
        percent(skus_up, sku_days).alias("up_pct"),
        percent(skus_down, sku_days).alias("down_pct"),
        percent(skus_up, skus_up + skus_down).alias("up_share_pct"),
        ratio_of_sums("price_rise", "days").alias("mean_rise"),
        ratio_of_sums("price_fall", "days").alias("mean_fall"),
    )


def retail_price_movements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the daily percentage of SKUs repriced up or down, and the mean price changes, per region."""
    return _price_movements(RetailTables(spark, data_dir, output), "region_name")


def store_price_movements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the daily percentage of SKUs repriced up or down, and the mean price changes, per store."""
    return _price_movements(RetailTables(spark, data_dir, output), "store")


def retail_price_change_histogram(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build 50-bin histograms of daily mean price increases and decreases, weighted by the number of SKUs repriced."""
    sales = RetailTables(spark, data_dir, output).sales()
    return histogram(
        sales,
        list(PRICE_CHANGE_COLUMNS),
        bins=50,
        weights=PRICE_CHANGE_COLUMNS,
        name="products",
    )


def retail_daily_price_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build 20-bin histograms of chain-wide daily mean price increases and decreases, to identify campaign days."""
    sales = RetailTables(spark, data_dir, output).sales()
    daily_means = sales.groupBy("sale_date").agg(
        *[F.avg(name).alias(name) for name in PRICE_CHANGE_COLUMNS]
    )
    return histogram(daily_means, list(PRICE_CHANGE_COLUMNS), bins=20, name="days")
