"""Cleaned input tables for the retail reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, alias_columns
from tallyloom.operators.joins import skew_join
from tallyloom.plans.retail.mart import MART_TABLE, sales_mart
from tallyloom.plans.retail.sheets import (
    SALES_MEASURES,
    SECTION_KEY,
    Sheets,
    clean_sheet,
    clean_stores,
    find_skewed_stores,
)
from tallyloom.sources.store import read_stored_table
from tallyloom.sources.tables import read_raw


class RetailTables:
    """Read retail tables from the mart in ``output`` if it exists, avoiding the deduplication shuffle.

    Otherwise, clean only the raw data the report needs, without persisting it.
    """

    def __init__(self, spark: SparkSession, data_dir: str, output: str | None = None):
        self._spark, self._data_dir = spark, data_dir
        self._stored_mart = read_stored_table(spark, data_dir, output, MART_TABLE)

    def _raw(self, table: str) -> DataFrame:
        return read_raw(self._spark, self._data_dir, table)

    def mart(self) -> DataFrame:
        """Return all cleaned sales rows, enriched with store attributes, events and holidays."""
        if self._stored_mart is not None:
            return self._stored_mart
        return sales_mart(Sheets.in_folder(self._spark, self._data_dir))

    def sales(self) -> DataFrame:
        """Return the cleaned sales sheet. Rows with conflicting values for the same day are all retained."""
        if self._stored_mart is not None:
            return self._stored_mart.select(*SECTION_KEY, "sale_date", *SALES_MEASURES)
        return clean_sheet(self._raw("store_days"))

    def matched_sales(self) -> DataFrame:
        """Return the cleaned sales rows that match a known store, joined with its attributes."""
        if self._stored_mart is not None:
            return self._stored_mart.filter(F.col("store_id").isNotNull())
        stores = clean_stores(self._raw("stores"))
        skewed_stores = find_skewed_stores(self._raw("store_days"))
        return skew_join(self.sales(), stores, SECTION_KEY, hot=skewed_stores)

    def section_totals(
        self, measures: Sequence[str] = (), by: Mapping[str, ColumnLike] | None = None
    ) -> DataFrame:
        """Sum sales measures and count ``days`` per known store section, then join the store attributes.

        ``by`` adds calendar periods to the grouping keys. Aggregating before the join reduces skewed stores to a few rows.
        """
        sections = self.sales().groupBy(*SECTION_KEY, *alias_columns(by or {}))
        totals = sections.agg(
            F.count("*").alias("days"),
            *[F.sum(measure).alias(measure) for measure in measures]
        )
        return totals.join(clean_stores(self._raw("stores")), list(SECTION_KEY))
