"""Train/test splits and cross-validation folds, determined by keys and a seed, not by row order or partitioning."""

import datetime
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import to_column
from tallyloom.functions.draws import DEFAULT_SEED, seeded_hash
from tallyloom.functions.numbers import total, integer_divide
from tallyloom.operators.aggregates import with_shares
from tallyloom.operators.ranking import Desc, shuffle_rows, with_row_number

SPLIT_COL = "split"


def _with_split(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn(SPLIT_COL, F.when(is_test, "test").otherwise("train"))


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(F.col(SPLIT_COL) == "train")


def held_out_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(F.col(SPLIT_COL) == "test")


def random_split(
    df: DataFrame, keys: Sequence[str], test_share: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign about ``test_share`` of the keys to 'test' and the rest to 'train' by hash, without a shuffle."""
    if not 0 <= test_share < 1:
        raise ValueError("The test share must be at least 0 and below 1.")
    return _with_split(
        df, seeded_hash(keys, seed) < f"{min(round(test_share * 0x10000), 0xFFFF):04x}"
    )


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    test_share: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign exactly ``test_share`` of each class, rounded down, to 'test', taking rows in seeded random order."""
    test_fraction = Fraction(test_share).limit_denominator(10_000)
    shuffled_df = shuffle_rows(df, keys, "_place", seed, by=[label_col], size="_size")
    test_size = integer_divide(
        F.col("_size") * test_fraction.numerator, test_fraction.denominator
    )
    return _with_split(shuffled_df, F.col("_place") <= test_size).drop(
        "_place", "_size"
    )


def time_split(
    df: DataFrame, date_col: str, train_until: datetime.date | float
) -> DataFrame:
    """Split chronologically at an inclusive training cutoff, given as a date or a fraction of the date range."""
    if isinstance(train_until, float):
        min_date = F.min(to_column(date_col))
        max_date = F.max(to_column(date_col))
        train_until = df.agg(
            F.date_add(
                min_date, (F.datediff(max_date, min_date) * train_until).cast("int")
            )
        ).scalar()
    return _with_split(df, to_column(date_col) > train_until)


def class_shares(df: DataFrame, label_col: str) -> DataFrame:
    """Return the class distribution of each split as a count (``rows``) and a percentage (``share_pct``)."""
    counts_df = df.groupBy(SPLIT_COL, to_column(label_col)).agg(
        F.count("*").alias("rows")
    )
    return with_shares(counts_df, {"share_pct": "rows"}, by=[SPLIT_COL])


def random_folds(
    df: DataFrame, keys: Sequence[str], num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a hash-based ``fold`` from 1 to ``num_folds``, without a shuffle."""
    key_hash = F.conv(F.substring(seeded_hash(keys, seed), 1, 8), 16, 10).cast("bigint")
    return df.withColumn("fold", (key_hash % num_folds + 1).cast("int"))


def stratified_folds(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    num_folds: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``fold`` from 1 to ``num_folds``, distributing each class evenly across folds.

    Round-robin assignment continues across class boundaries, so even very small classes leave no fold empty.
    """
    hashed_df = df.withColumn("_draw", seeded_hash(keys, seed))
    numbered_df = with_row_number(
        hashed_df, [Desc(label_col), "_draw", *keys], "fold"
    ).drop("_draw")
    return numbered_df.withColumn(
        "fold", ((F.col("fold") - 1) % num_folds + 1).cast("int")
    )


def time_series_folds(df: DataFrame, date_col: str, num_folds: int) -> DataFrame:
    """Return expanding-window validation folds: one row per ``fold`` with its date boundaries and row counts.

    The distinct dates are split into ``num_folds + 1`` equal blocks, with the remainder in the first. Each fold
    validates on one block and trains on all earlier blocks. The result is empty if there are too few dates.
    """
    daily_counts_df = (
        df.filter(to_column(date_col).isNotNull())
        .groupBy(to_column(date_col).alias("day"))
        .agg(F.count("*").alias("rows"))
    )
    numbered_df = with_row_number(
        daily_counts_df, ["day"], "days_so_far", size="days_in_all"
    )
    block_size = integer_divide("days_in_all", num_folds + 1)
    block_index = num_folds - F.floor(
        (F.col("days_in_all") - F.col("days_so_far")) / block_size
    ).cast("int")
    blocks_df = numbered_df.filter(block_size > 0).withColumn("block", block_index)
    fold_dates_df = blocks_df.withColumn(
        "fold", F.explode(F.sequence(F.greatest("block", F.lit(1)), F.lit(num_folds)))
    )
    is_validation = F.col("block") == F.col("fold")
    return fold_dates_df.groupBy("fold").agg(
        F.max(F.when(~is_validation, F.col("day"))).alias("fit_end"),
        F.min(F.when(is_validation, F.col("day"))).alias("valid_start"),
        F.max("day").alias("valid_end"),
        total("rows", ~is_validation).alias("fit_rows"),
        total("rows", is_validation).alias("valid_rows"),
    )
