"""The store-day mart: cleaned sales rows enriched with store attributes, events and holidays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import alias_columns
from tallyloom.operators.cleaning import drop_missing
from tallyloom.operators.joins import (
    Dimension,
    SkewedKeys,
    with_scalar_columns,
    enrich,
    with_file_row_index,
)
from tallyloom.operators.quality import (
    IS_TIDY,
    duplicate_summary_from_counts,
    duplicate_summary,
    join_audit,
    null_counts,
    distinct_raw_and_normalized_rows,
    repeated_keys,
    assert_no_violations,
)
from tallyloom.operators.reshape import melt, union_labelled
from tallyloom.plans.retail.sheets import (
    SALES_MEASURES,
    SECTION_KEY,
    STORE_MEASURES,
    Sheets,
    clean_holidays,
    clean_sheet,
    clean_stores,
    event_days,
    find_skewed_stores,
)
from tallyloom.runtime import run_concurrently, materialize
from tallyloom.sources.store import TableStore, open_run_store

MART_TABLE = "mart"
STORE_DAY_KEY = ("store_id", "store", "sale_date")
STORE_COLUMNS = (
    "store_id",
    "city",
    "region_name",
    *STORE_MEASURES,
    "schedule",
    "open_hours",
    "self_checkout_pct",
)
HOLIDAY_COLUMNS = ("holiday", "holiday_status", "holiday_fixed")
# Default for the holiday columns on non-holidays (Portuguese for "there was no holiday").
NO_HOLIDAY = "não houve feriado"


def mart_dimensions(sheets: Sheets) -> list[Dimension]:
    """Build the cleaned store, event and holiday dimensions, each with one row per join key.

    The event and holiday calendars are materialized first because their size determines the join strategy and cannot
    be estimated from their sources.
    """
    calendars = [
        event_days(sheets.events).toDF(*STORE_DAY_KEY, "event_count"),
        clean_holidays(sheets.holidays, sheets.sales).toDF(
            *STORE_DAY_KEY, *HOLIDAY_COLUMNS
        ),
    ]
    events, holidays = run_concurrently(
        sheets.sales.sparkSession, materialize, calendars
    )
    return [
        Dimension(
            "stores",
            clean_stores(sheets.stores).select(*SECTION_KEY, *STORE_COLUMNS),
            SECTION_KEY,
        ),
        Dimension("events", events, STORE_DAY_KEY, {"event_count": 0}),
        Dimension(
            "holidays",
            holidays,
            STORE_DAY_KEY,
            dict.fromkeys(HOLIDAY_COLUMNS, NO_HOLIDAY),
        ),
    ]


def _join_mart_dimensions(
    sales: DataFrame, dimensions: list[Dimension], hot: SkewedKeys
) -> DataFrame:
    return enrich(sales, dimensions, hot).select(
        *SECTION_KEY,
        "sale_date",
        *SALES_MEASURES,
        *STORE_COLUMNS,
        "event_count",
        *HOLIDAY_COLUMNS,
        F.year("sale_date").alias("sale_year"),
        F.month("sale_date").alias("sale_month"),
    )


def sales_mart(sheets: Sheets) -> DataFrame:
    """Join cleaned sales to the mart dimensions. Sales with no matching store are kept, with null attributes."""
    return _join_mart_dimensions(
        clean_sheet(sheets.sales),
        mart_dimensions(sheets),
        find_skewed_stores(sheets.sales),
    )


def get_or_build_mart(table_store: TableStore, data_dir: str) -> DataFrame:
    """Read the mart from the table store, building it from the raw tables if it does not exist."""
    return table_store.read_or_write(
        MART_TABLE, lambda: sales_mart(Sheets.in_folder(table_store.spark, data_dir))
    )


def _write_audited_mart(sheets: Sheets, target: TableStore) -> DataFrame:
    """Write the source data quality reports, then the mart, and return the cleaned sales used to build it.

    A single shuffle of the sales rows both counts duplicates and deduplicates the cleaned rows. The joins also run only
    once, unless duplicate dimension keys require a join audit to check for fan-out.
    """
    nulls = {sheet: null_counts(df) for sheet, df in vars(sheets).items()}
    steps = [
        lambda: materialize(distinct_raw_and_normalized_rows(sheets.sales)),
        lambda: mart_dimensions(sheets),
        lambda: target.read_or_write(
            "source_nulls", lambda: union_labelled(nulls, "sheet")
        ),
    ]
    row_counts, dimensions, _ = run_concurrently(
        target.spark, lambda step: step(), steps
    )
    sales = drop_missing(row_counts.filter(IS_TIDY).select(sheets.sales.columns))
    hot_keys = find_skewed_stores(sheets.sales)

    duplicate_summaries = {
        sheet: duplicate_summary(df)
        for sheet, df in vars(sheets).items()
        if sheet != "sales"
    }
    duplicates = union_labelled(
        {"sales": duplicate_summary_from_counts(row_counts), **duplicate_summaries},
        "sheet",
    )
    reports = target.publish(
        {"source_duplicates": duplicates, "repeated_keys": repeated_keys(dimensions)}
    )
    if not reports["repeated_keys"].filter("keys > 0").isEmpty():
        fan_out_joins = join_audit(sales, dimensions, hot_keys).filter(
            "rows_after != rows_before"
        )
        assert_no_violations(fan_out_joins, "A join would repeat sales rows")
    target.write(MART_TABLE, _join_mart_dimensions(sales, dimensions, hot_keys))
    return sales


def _join_checks(sales: DataFrame, mart: DataFrame) -> DataFrame:
    """Audit the joins from the stored mart. Left joins never drop rows, so equal totals rule out fan-out at any step."""
    unmatched = {
        "stores": F.count_if(F.col("store_id").isNull()),
        "events": F.count_if(F.col("event_count") == 0),
        "holidays": F.count_if(F.col("holiday") == NO_HOLIDAY),
    }
    rows_before = sales.agg(F.count("*").alias("rows_before"))
    rows_after = F.count("*").alias("rows_after")
    counts = with_scalar_columns(
        mart.agg(rows_after, *alias_columns(unmatched)), rows_before
    )
    return melt(
        counts, ["rows_before", "rows_after"], list(unmatched), "step", "unmatched_rows"
    ).selectExpr(
        "step",
        "rows_before",
        "rows_after",
        "unmatched_rows",
        "rows_after - rows_before AS duplicate_rows",
    )


def build_mart(
    sheets: Sheets, target: TableStore, export_csv: bool = False
) -> DataFrame:
    """Audit the sheets, then write the mart, the row counts of every join, and optionally a CSV export.

    Sales rows are deduplicated first, so a join introduces duplicates if and only if it changes the row count. In that
    case the job fails before the mart is written.
    """
    sales = (
        clean_sheet(sheets.sales)
        if target.has(MART_TABLE)
        else _write_audited_mart(sheets, target)
    )
    mart = target.read(MART_TABLE)
    checks = target.read_or_write("join_checks", lambda: _join_checks(sales, mart))
    assert_no_violations(
        checks.filter("rows_after != rows_before"),
        "The mart does not have one row per clean sales row",
    )
    if export_csv:
        target.export_csv("mart_csv", mart)
    return mart


def retail_mart_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and join the four sheets, and write the mart used for clustering and forecasting."""
    return build_mart(
        Sheets.in_folder(spark, data_dir), open_run_store(spark, data_dir, output)
    )


def retail_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched and duplicated rows for each join of the raw sheets, to show why they need cleaning."""
    sheets = Sheets.in_folder(spark, data_dir)
    dimensions = [
        Dimension("stores", sheets.stores, SECTION_KEY),
        Dimension(
            "events",
            sheets.events.withColumnRenamed("start_date", "sale_date"),
            STORE_DAY_KEY,
        ),
        Dimension(
            "holidays",
            sheets.holidays.withColumnRenamed("holiday_date", "sale_date"),
            STORE_DAY_KEY,
        ),
    ]
    return join_audit(
        with_file_row_index(sheets.sales),
        dimensions,
        SkewedKeys(sheets.sales.select("store")),
    )
