"""Scalable sorting, top-k, row numbering and running totals that avoid moving a table or group into a single task.

A sort order is a list of column names, each optionally wrapped in :class:`Desc`. Nulls sort last in both directions.
End the order with a unique key so that ties are broken deterministically.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, to_column, columns, alias_columns
from tallyloom.functions.draws import DEFAULT_SEED, seeded_hash
from tallyloom.runtime import materialize, with_size_estimate, shuffle_partitions

BLOCK = "_block"
BLOCK_ROW_ID = "_slot"


@dataclass(frozen=True)
class Desc:
    """Marks a sort column as descending."""

    name: str


Order = Sequence[str | Desc]


def sort_keys(order: Order, reverse: bool = False) -> list[Column]:
    """Build the sort expressions for ``order``. ``reverse`` flips both the direction and the null ordering."""
    asc, desc = (
        (F.desc_nulls_first, F.asc_nulls_first)
        if reverse
        else (F.asc_nulls_last, F.desc_nulls_last)
    )
    return [
        desc(to_column(key.name)) if isinstance(key, Desc) else asc(to_column(key))
        for key in order
    ]


def sort_within_groups(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Repartition by ``keys`` and sort each group. Intended for groups of bounded size, such as one row per day."""
    return df.repartition(*columns(keys)).sortWithinPartitions(
        *sort_keys([*keys, *order])
    )


def top_k_rows(
    df: DataFrame, order: Order, k: int, from_end: bool = False
) -> DataFrame:
    """Return the first or last ``k`` rows, numbered from 1 in ``place``. Each task keeps a heap of ``k`` rows."""
    top_k_df = df.orderBy(*sort_keys(order, reverse=from_end)).limit(k)
    return top_k_df.withColumn(
        "place", F.row_number().over(Window.orderBy(*sort_keys(order)))
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, output_col: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows per group. Spark also applies the limit before the shuffle, which mitigates skew."""
    window = Window.partitionBy(*columns(keys)).orderBy(*sort_keys(order))
    return df.withColumn(output_col, F.row_number().over(window)).filter(
        to_column(output_col) <= k
    )


def rows_at_group_max(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the rows with each group's maximum value, including ties. Other rows are dropped before the shuffle."""
    window = Window.partitionBy(*columns(keys)).orderBy(*sort_keys([Desc(value_col)]))
    return (
        df.withColumn("_rank", F.rank().over(window)).filter("_rank = 1").drop("_rank")
    )


def top_and_bottom(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreakers: Order, k: int
) -> DataFrame:
    """Return each group's ``k`` highest and ``k`` lowest rows in one pass, with ``side`` set to 'top' or 'bottom'."""
    exploded = df.withColumn("side", F.explode(F.lit(["top", "bottom"])))
    signed = exploded.withColumn(
        "_signed",
        F.when(F.col("side") == "top", -to_column(value_col)).otherwise(
            to_column(value_col)
        ),
    )
    return top_k_per_group(signed, [*keys, "side"], ["_signed", *tiebreakers], k).drop(
        "_signed"
    )


def sorted_blocks(df: DataFrame, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Range-partition every group into consecutive sorted blocks that each fit in one task.

    ``BLOCK`` identifies a group's rows in one range partition, and ``BLOCK_ROW_ID`` is consecutive within a block.
    Range boundaries are sampled, so the result is materialized to ensure all downstream reads see the same blocks.
    """
    sort_exprs = sort_keys([*by, *order])
    block_id = F.struct(F.spark_partition_id().alias("_part"), *columns(by))
    sorted_df = df.repartitionByRange(*sort_exprs).sortWithinPartitions(*sort_exprs)
    return materialize(
        sorted_df.withColumns(
            {BLOCK: block_id, BLOCK_ROW_ID: F.monotonically_increasing_id()}
        )
    )


def block_offsets(
    blocks: DataFrame, by: Sequence[str], measures: Mapping[str, ColumnLike]
) -> DataFrame:
    """Return one row per block, with structs of sums ``_inside`` the block, ``_before`` it and over its ``_group``."""
    block_sums = blocks.groupBy(BLOCK).agg(
        F.min(BLOCK_ROW_ID).alias("_first_slot"),
        F.struct(
            *[
                F.sum(to_column(measure)).alias(name)
                for name, measure in measures.items()
            ]
        ).alias("_inside"),
    )
    # A group has at most one block per partition, so this window stays small regardless of group size.
    window = Window.partitionBy(*[F.col(BLOCK)[name] for name in by]).orderBy(
        F.col(BLOCK)["_part"]
    )

    def cumulative_sums(frame_end: int) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.struct(
            *alias_columns(
                {
                    n: F.coalesce(F.sum(F.col("_inside")[n]).over(frame), F.lit(0))
                    for n in measures
                }
            )
        )

    offsets = block_sums.withColumns(
        {
            "_before": cumulative_sums(-1),
            "_group": cumulative_sums(Window.unboundedFollowing),
        }
    )
    # Without grouping there is at most one row per shuffle partition, so broadcasting is safe.
    return with_size_estimate(offsets) if by else F.broadcast(offsets)


def sum_within_blocks(
    blocks: DataFrame, measures: Mapping[str, ColumnLike]
) -> DataFrame:
    """Add a running total of each measure within each block, including the current row.

    Blocks are repartitioned by their original partition ID; hash partitioning would put several in the same task.
    """
    with_partition_id = blocks.withColumn("_part", F.col(BLOCK)["_part"])
    window = (
        Window.partitionBy("_part", BLOCK)
        .orderBy(BLOCK_ROW_ID)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        name: F.coalesce(F.sum(to_column(measure)).over(window), F.lit(0))
        for name, measure in measures.items()
    }
    return (
        with_partition_id.repartitionById(
            shuffle_partitions(blocks.sparkSession), "_part"
        )
        .withColumns(sums)
        .drop("_part")
    )


def with_row_number(
    df: DataFrame,
    order: Order,
    output_col: str,
    by: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within groups of any size. ``size`` optionally names a group row count column."""
    blocks = sorted_blocks(df, order, by)
    new_cols = {
        output_col: F.col("_before.rows")
        + F.col(BLOCK_ROW_ID)
        - F.col("_first_slot")
        + 1
    }
    if size:
        new_cols[size] = F.col("_group.rows")
    return blocks.join(block_offsets(blocks, by, {"rows": F.lit(1)}), BLOCK).select(
        *columns(df.columns), *alias_columns(new_cols)
    )


def running_totals(
    df: DataFrame,
    order: Order,
    measures: Mapping[str, ColumnLike],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's inclusive running total as ``NAME_so_far`` and its group total as ``NAME_in_all``."""
    blocks = sorted_blocks(df, order, by)
    partial_sums = sum_within_blocks(
        blocks, {f"{name}_so_far": measure for name, measure in measures.items()}
    )
    new_cols = {}
    for name in measures:
        new_cols[f"{name}_so_far"] = F.col("_before")[name] + to_column(
            f"{name}_so_far"
        )
        new_cols[f"{name}_in_all"] = F.col("_group")[name]
    return partial_sums.join(block_offsets(blocks, by, measures), BLOCK).select(
        *columns(df.columns), *alias_columns(new_cols)
    )


def rank_join(
    left: DataFrame,
    right: DataFrame,
    left_order: Order,
    right_order: Order,
    output_col: str = "place",
) -> DataFrame:
    """Join two DataFrames on row number, each numbered in its own sort order."""
    return with_row_number(left, left_order, output_col).join(
        with_row_number(right, right_order, output_col), output_col
    )


def shuffle_rows(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Apply :func:`with_row_number` in a pseudorandom order determined only by the seed and the row keys."""
    hashed = df.withColumn("_draw", seeded_hash(keys, seed))
    return with_row_number(hashed, ["_draw", *keys], output_col, by, size).drop("_draw")
