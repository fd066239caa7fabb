"""Shop transaction ledger. Positive quantities are purchases and negative quantities are returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import nan_as_null
from tallyloom.sources.tables import read_raw


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read transactions and add unit and amount columns for purchases and returns, null where not applicable."""
    qty = F.col("qty").cast("bigint")
    amount = nan_as_null("amount")
    return read_raw(spark, data_dir, "shop_transactions").withColumns(
        {
            "units_bought": F.when(qty > 0, qty),
            "amount_bought": F.when(qty > 0, amount),
            "units_returned": F.when(qty < 0, -qty),
            "amount_returned": F.when(qty < 0, -amount),
        }
    )
