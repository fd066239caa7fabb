"""Descriptive statistics for daily sales and hypothesis tests against the store revenue target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.hypothesis import one_sample_test
from tallyloom.operators.joins import find_duplicate_key_rows
from tallyloom.operators.quantiles import box_stats, describe
from tallyloom.operators.reshape import transpose, union_all
from tallyloom.plans.retail.sheets import SALES_MEASURES, STORE_MEASURES, daily_revenue
from tallyloom.plans.retail.tables import RetailTables
from tallyloom.runtime import materialize
from tallyloom.sources.literals import literal_table

DAILY_REVENUE_TARGET = 34_000


def retail_describe(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute summary statistics for daily sales, with one row per statistic and one column per measure."""
    zero_counts = literal_table(
        spark,
        [(measure, 0) for measure in SALES_MEASURES],
        "measure string, count bigint",
    )
    sales = RetailTables(spark, data_dir, output).sales()
    summary = union_all([describe(sales, SALES_MEASURES), zero_counts])
    return transpose(summary, "measure", SALES_MEASURES, "statistic")


def city_sales_describe(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute summary statistics for store-day revenue and units by city."""
    sales = RetailTables(spark, data_dir, output).matched_sales()
    summary = describe(sales, ["revenue", "units"], by=["city"])
    return summary.toDF(
        "city",
        "measure",
        "day_count",
        "mean",
        "std",
        "lowest",
        "q1",
        "q2",
        "q3",
        "highest",
    )


def retail_repeated_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List sales rows that have a duplicate (store, date) key but different values."""
    sales = RetailTables(spark, data_dir, output).sales()
    return find_duplicate_key_rows(materialize(sales), ["store", "sale_date"])


def retail_outlier_boxes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute box plot statistics and IQR outlier counts for every sales and store measure."""
    sales = RetailTables(spark, data_dir, output).matched_sales()
    return box_stats(sales, [*SALES_MEASURES, *STORE_MEASURES])


def store_revenue_target_test(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: float = DAILY_REVENUE_TARGET,
) -> DataFrame:
    """Run a one-sided, one-sample test of whether each store's mean daily revenue exceeds the target."""
    sales = RetailTables(spark, data_dir, output).sales()
    store_days = daily_revenue(sales)
    return one_sample_test(store_days, "revenue", target, ["store"], "greater").select(
        "store",
        F.col("count").alias("day_count"),
        F.col("mean").alias("mean_revenue"),
        F.sqrt("variance").alias("std_revenue"),
        "statistic",
        "z_p_value",
        "t_p_value",
        "reject",
    )
