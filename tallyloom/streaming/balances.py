"""Maintain a running balance per shop transaction from purchases and returns that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.columns import nan_as_null
from tallyloom.functions.numbers import round_to, total
from tallyloom.streaming.arrivals import FileStreamSource
from tallyloom.streaming.upserts import UpsertTable


def transaction_balances(transactions: DataFrame) -> DataFrame:
    """Compute units bought and returned, net amount and outcome per transaction, from batch or streaming input."""
    qty = F.col("qty").cast("bigint")
    totals = (
        transactions.filter(qty != 0)
        .groupBy("transaction_id")
        .agg(
            total(qty, qty > 0).alias("units_bought"),
            total(-qty, qty < 0).alias("units_returned"),
            round_to(total(nan_as_null("amount")), 2).alias("net_amount"),
            F.max("tran_date").alias("last_date"),
        )
    )
    units_bought = F.col("units_bought")
    units_returned = F.col("units_returned")
    outcome = (
        F.when(units_returned == 0, "kept")
        .when(units_returned < units_bought, "partly_returned")
        .when(units_returned == units_bought, "fully_returned")
        .otherwise("over_returned")
    )
    return totals.withColumn("outcome", outcome)


def balances(spark: SparkSession, output: str) -> UpsertTable:
    """Return the upsert table that stores transaction balances."""
    return UpsertTable(spark, f"{output}/balances", ["transaction_id"])


def start_balances(
    spark: SparkSession, arrivals: FileStreamSource, output: str
) -> StreamingQuery:
    """Start a query that maintains :func:`transaction_balances`. Each micro-batch upserts only the updated rows."""
    updates = transaction_balances(arrivals.read(spark, "shop_transactions"))
    writer = updates.writeStream.outputMode("update").foreachBatch(
        balances(spark, output).upsert
    )
    return arrivals.start(spark, writer, output)
