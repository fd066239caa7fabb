"""Correlations and hypothesis tests on the bank's customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.ml.features import scale_columns
from tallyloom.operators.aggregates import correlation_matrix
from tallyloom.operators.cleaning import drop_missing
from tallyloom.operators.hypothesis import (
    ALPHA,
    anova_oneway,
    chi_square_of_cells,
    shapiro_wilk,
    two_sample_test,
)
from tallyloom.operators.reshape import (
    cell_counts,
    melt,
    stack,
    union_all,
    union_labelled,
    with_empty_cells,
)
from tallyloom.plans.bank.features import NUMERIC, read_complete_customers
from tallyloom.sources.literals import literal_table
from tallyloom.sources.store import open_run_store
from tallyloom.sources.tables import read_raw

SCREENED_COLUMNS = (
    "credit_score",
    "age",
    "tenure",
    "balance",
    "num_products",
    "salary",
    "exited",
    "complain",
    "points",
)
MEAN_COMPARISONS = (("salary", "is_active"), ("tenure", "points"))
INDEPENDENCE_TEST_PAIRS = (
    *(
        (name, "exited")
        for name in (
            "has_card",
            "is_active",
            "satisfaction",
            "card_type",
            "gender",
            "country",
        )
    ),
    ("salary", "is_platinum"),
)


def bank_leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the numeric columns and the label. Near-perfect correlation with the label indicates target leakage."""
    return correlation_matrix(
        read_raw(spark, data_dir, "bank_customers"), SCREENED_COLUMNS
    )


def age_gap_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test per country for a difference in mean age between men and women."""
    gender = F.col("gender")
    customers = drop_missing(
        read_raw(spark, data_dir, "bank_customers"), ["country", "age"]
    )
    ages = [F.when(gender == level, F.col("age")) for level in ("Male", "Female")]
    return two_sample_test(
        customers.filter(gender.isin("Male", "Female")), *ages, by=["country"]
    ).select(
        "country",
        F.col("first_count").alias("men"),
        F.col("second_count").alias("women"),
        F.col("first_mean").alias("mean_age_men"),
        F.col("second_mean").alias("mean_age_women"),
        *("statistic", "dof", "z_p_value", "t_p_value", "reject"),
    )


def bank_pooled_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Student's t-test for equal means on pairs of min-max scaled columns."""
    compared_cols = [name for pair in MEAN_COMPARISONS for name in pair]
    scaled = scale_columns(read_complete_customers(spark, data_dir), compared_cols)
    return union_all(
        two_sample_test(scaled, first, second, equal_variances=True).select(
            F.lit(first).alias("first_column"),
            F.lit(second).alias("second_column"),
            F.col("first_count").alias("row_count"),
            *("first_mean", "second_mean", "statistic", "dof"),
            F.col("t_p_value").alias("p_value"),
            (F.col("t_p_value") <= ALPHA).alias("reject"),
        )
        for first, second in MEAN_COMPARISONS
    )


def bank_chi_square(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run chi-square independence tests on pairs of customer attributes. Also writes their contingency tables."""
    customers = read_complete_customers(spark, data_dir).withColumns(
        # Adding zero normalizes -0.0 to 0.0, so both map to the same level when cast to string.
        {
            "is_platinum": (F.col("card_type") == "PLATINUM").cast("int"),
            "salary": F.col("salary") + 0.0,
        }
    )
    pair_exprs = {
        first: {
            "second_column": F.lit(second),
            "first_level": F.col(first).cast("string"),
            "second_level": second,
        }
        for first, second in INDEPENDENCE_TEST_PAIRS
    }
    stacked = stack(customers, [], "first_column", pair_exprs)
    cells = cell_counts(
        stacked, "first_level", "second_level", by=["first_column", "second_column"]
    )
    open_run_store(spark, data_dir, output).publish(
        {"contingency_tables": with_empty_cells(cells)}
    )
    all_pairs = literal_table(
        spark, INDEPENDENCE_TEST_PAIRS, "first_column string, second_column string"
    )
    empty_defaults = {
        "row_count": 0,
        "statistic": 0.0,
        "dof": 0,
        "p_value": 1.0,
        "reject": False,
    }
    return all_pairs.join(chi_square_of_cells(cells), all_pairs.columns, "left").fillna(
        empty_defaults
    )


def bank_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one-way ANOVA across four scaled columns, and on credit score by card type."""
    customers = read_complete_customers(spark, data_dir)
    compared_cols = ["credit_score", "salary", "tenure", "num_products"]
    samples = {
        "scaled_columns": melt(
            scale_columns(customers, compared_cols), [], compared_cols, "group"
        ),
        "credit_score_by_card_type": customers.select("card_type", "credit_score").toDF(
            "group", "value"
        ),
    }
    results = anova_oneway(
        union_labelled(samples, "test_name"), "value", "group", ["test_name"]
    )
    all_tests = literal_table(spark, zip(samples), "test_name string")
    return all_tests.join(results, "test_name", "left").fillna(
        {"dof_between": 0, "dof_within": 0}
    )


def bank_normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk normality test on each numeric column."""
    long_df = melt(
        read_raw(spark, data_dir, "bank_customers"), [], NUMERIC, "column_name"
    )
    all_columns = literal_table(spark, zip(NUMERIC), "column_name string")
    return shapiro_wilk(union_all([long_df, all_columns]), "value", by=["column_name"])
