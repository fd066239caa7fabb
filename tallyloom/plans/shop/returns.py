"""Purchases and returns by period, product and sales channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import indicator
from tallyloom.functions.numbers import percent, total
from tallyloom.functions.text import concat_label
from tallyloom.operators.cleaning import drop_missing
from tallyloom.operators.periods import calendar_profile, period_diff, resample
from tallyloom.operators.ranking import Desc, top_k_per_group, with_row_number
from tallyloom.operators.reshape import stack
from tallyloom.plans.shop.ledger import read_ledger

MONTH = {"tran_year": "year", "tran_month": "month"}


def returns_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customers, purchases, returns and unit return rate."""
    customer_metrics = {
        "visits": F.count("customer_id"),
        "customers": F.count_distinct("customer_id"),
    }
    transaction_metrics = {
        "purchase_rows": F.count("units_bought"),
        "units_bought": total("units_bought"),
        "amount_bought": total("amount_bought"),
        "return_rows": F.count("units_returned"),
        "units_returned": total("units_returned"),
        "amount_returned": total("amount_returned"),
        "return_pct": percent(total("units_returned"), total("units_bought")),
    }
    monthly_kpis = calendar_profile(
        read_ledger(spark, data_dir),
        "tran_date",
        MONTH,
        customer_metrics | transaction_metrics,
    )
    kpis_with_change = period_diff(
        monthly_kpis, list(MONTH), {"customer_change": "customers"}
    )
    return kpis_with_change.select(
        *MONTH, *customer_metrics, "customer_change", *transaction_metrics
    )


def returns_period_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample visits, purchases and returns into gap-filled weekly, monthly and yearly series."""
    measures = {
        "visits": indicator(F.col("customer_id").isNotNull()),
        **{name: name for name in ("units_bought", "amount_bought", "units_returned")},
    }
    return resample(
        read_ledger(spark, data_dir), "tran_date", ["week", "month", "year"], measures
    )


def returns_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by mean units returned over months with returns, and report their sales and return rate."""
    transactions = drop_missing(
        read_ledger(spark, data_dir), ["category", "subcategory"]
    ).filter("qty != 0")
    monthly_metrics = {
        "purchase_rows": F.count("units_bought"),
        "return_rows": F.count("units_returned"),
        "bought": F.sum("units_bought"),
        "returned": F.sum("units_returned"),
    }
    labelled = transactions.withColumn(
        "product", concat_label(["category", "subcategory"], "-")
    )
    products = (
        calendar_profile(labelled, "tran_date", MONTH, monthly_metrics, ["product"])
        .groupBy("product")
        .agg(
            F.sum("purchase_rows").alias("purchase_rows"),
            F.sum("return_rows").alias("return_rows"),
            F.avg("bought").alias("monthly_bought"),
            F.avg("returned").alias("monthly_returned"),
            percent(F.sum("return_rows"), F.sum("purchase_rows")).alias("return_pct"),
        )
    )
    ranked = with_row_number(products, [Desc("monthly_returned"), "product"], "place")
    return ranked.select("product", F.col("place").cast("int"), *products.columns[1:])


def returns_channel_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sales channel's top ten days and months by units sold, and top ten months by units returned."""
    month = F.trunc("tran_date", "month")
    rankings = {
        "sales_day": {"period_start": "tran_date", "units": "units_bought"},
        "sales_month": {"period_start": month, "units": "units_bought"},
        "returns_month": {"period_start": month, "units": "units_returned"},
    }
    stacked = drop_missing(
        stack(read_ledger(spark, data_dir), ["store_type"], "ranking", rankings)
    )
    period_totals = stacked.groupBy("store_type", "ranking", "period_start").agg(
        F.sum("units").alias("units")
    )
    top_periods = top_k_per_group(
        period_totals, ["store_type", "ranking"], [Desc("units"), "period_start"], 10
    )
    return top_periods.select("store_type", "ranking", "place", "period_start", "units")
