"""Customer metrics for purchases and returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import percent, ratio, total
from tallyloom.operators.aggregates import ratio_of_sums, with_shares
from tallyloom.operators.cleaning import drop_missing
from tallyloom.operators.joins import with_aggregates, skew_join, with_file_row_index
from tallyloom.plans.shop.ledger import read_ledger
from tallyloom.runtime import checkpoint, materialize
from tallyloom.sources.tables import read_raw


def returns_customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how many customers return goods, how much, and how many have returned a whole transaction."""
    sum_exprs = [
        total(name).alias(name)
        for name in ("units_bought", "units_returned", "amount_returned")
    ]
    bought = F.col("units_bought")
    returned = F.col("units_returned")
    transactions = materialize(
        read_ledger(spark, data_dir)
        .groupBy("transaction_id", "customer_id")
        .agg(*sum_exprs)
    )
    is_fully_returned = (F.sum(returned) > 0) & (F.sum(returned) == F.sum(bought))
    flagged_transactions = with_aggregates(
        transactions, {"undone": is_fully_returned}, ["transaction_id"]
    )
    customers = (
        drop_missing(flagged_transactions, ["customer_id"])
        .groupBy("customer_id")
        .agg(
            *sum_exprs,
            F.count_if(returned > 0).alias("return_transactions"),
            F.bool_or("undone").alias("undone"),
        )
    )
    customer_count = F.count("*")
    buyer_count = F.count_if(bought > 0)
    returner_count = F.count_if(returned > 0)
    return_cols = ("return_transactions", "units_returned", "amount_returned")
    return customers.agg(
        customer_count.alias("customers"),
        buyer_count.alias("buyers"),
        returner_count.alias("returners"),
        percent(returner_count, buyer_count).alias("returner_pct"),
        *[
            ratio(F.sum(name), returner_count).alias(f"mean_{name}")
            for name in return_cols
        ],
        F.count_if("undone").alias("full_returners"),
        percent(F.count_if("undone"), customer_count).alias("full_returner_pct"),
    )


def purchase_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by buyer age, joined from the customer table, and compute the purchase-weighted mean age."""
    purchases = (
        read_ledger(spark, data_dir)
        .filter("qty > 0")
        .select("transaction_id", "customer_id")
    )
    customers = drop_missing(
        read_raw(spark, data_dir, "bank_customers").select("customer_id", "age")
    )
    matched_purchases = skew_join(
        with_file_row_index(purchases), customers, ["customer_id"]
    )
    transaction_ages = matched_purchases.groupBy("transaction_id").agg(
        F.min("age").alias("age")
    )
    age_counts = checkpoint(
        transaction_ages.groupBy("age").agg(F.count("*").alias("transaction_count"))
    )
    mean_age = ratio_of_sums(
        F.col("age") * F.col("transaction_count"), "transaction_count"
    )
    shares = with_shares(age_counts, {"share_pct": "transaction_count"})
    return with_aggregates(shares, {"overall_mean_age": mean_age}, fit_on=age_counts)
