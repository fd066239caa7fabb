"""Equi-joins that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import to_column, columns, alias_columns
from tallyloom.functions.lookups import map_strict
from tallyloom.functions.numbers import ratio
from tallyloom.runtime import (
    estimated_bytes,
    fits_broadcast,
    materialize,
    with_size_estimate,
    shuffle_partitions,
)

SALT = "_salt"
ROW_INDEX = "_row_index"
# A file within the broadcast threshold can hold far more rows than an executor should keep in a hash table.
MAX_BROADCAST_ROWS = 1_000_000
# Capacity of the frequent-items sketch, which bounds the number of hot keys embedded in a query plan.
MAX_SKEWED_KEYS = 2000
# The hot key threshold and the target salt bucket size, as fractions of the average partition's row count.
HOT_SHARE, PIECE_SHARE = 1 / 2, 1 / 8


class SkewedKeys:
    """Detect hot join keys and salt their rows to distribute them across partitions.

    Detection runs lazily, when a join first needs it, in one pass over ``keys`` that builds a small sketch per task.
    Inaccurate detection affects performance but never correctness, so ``keys`` may be a cheap proxy for the table being
    joined, such as its raw source.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys
        self._hash = F.xxhash64(
            *[
                to_column(field.name).try_cast(field.dataType)
                for field in keys.schema.toNullable()
            ]
        )

    @cached_property
    def pieces(self) -> dict[int, int]:
        """The number of salt buckets for each hot key, indexed by key hash."""
        sketch = F.call_function(
            "approx_top_k", self._hash, F.lit(MAX_SKEWED_KEYS), F.lit(MAX_SKEWED_KEYS)
        )
        row_count, top_keys = self._keys.agg(F.count("*"), sketch).first()
        loads = {
            key: count / row_count * shuffle_partitions(self._keys.sparkSession)
            for key, count in top_keys
        }
        return {
            key: math.ceil(load / PIECE_SHARE)
            for key, load in loads.items()
            if load >= HOT_SHARE
        }

    def _piece_count(self) -> Column:
        return F.coalesce(map_strict(self._hash, self.pieces), F.lit(1))

    def spread(self, df: DataFrame) -> DataFrame:
        """Add a salt column unless one already exists.

        The salt hashes the row's values and its input partition ID, which separates exact duplicates. Neither depends
        on the order in which a retried task reads its rows.
        """
        if SALT in df.columns:
            return df
        hashable = [name for name, data_type in df.dtypes if "map<" not in data_type]
        return df.withColumn(
            SALT,
            F.pmod(
                F.xxhash64(F.spark_partition_id(), *columns(hashable)),
                self._piece_count(),
            ),
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return df.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._piece_count() - 1))
        )


def with_file_row_index(parquet_df: DataFrame) -> DataFrame:
    """Add each row's index in its file, so that salting also separates duplicates within an input partition."""
    return parquet_df.withColumn(ROW_INDEX, F.col("_metadata.row_index"))


def _salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, hot: SkewedKeys
) -> DataFrame:
    if fits_broadcast(right):
        # Distinct keys take about a byte each even when compressed, so skip the count if bytes are within the row limit.
        if (
            estimated_bytes(right) <= MAX_BROADCAST_ROWS
            or right.count() <= MAX_BROADCAST_ROWS
        ):
            return left.join(F.broadcast(right), list(on), how)
        right = right.hint("merge")
    if not hot.pieces:
        return left.join(right, list(on), how)
    return hot.spread(left).join(hot.copy(right), [*on, SALT], how)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: SkewedKeys | None = None,
) -> DataFrame:
    """Join a table with potentially skewed keys to one with few rows per key.

    The right side is broadcast if it is small in both bytes and rows, which avoids skew. Otherwise, left rows with hot
    keys are salted across partitions and the matching right rows are replicated for each salt value. ``hot`` may cover
    some or all of the join keys; by default, hot keys are detected in a pass over ``left``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat unmatched right rows once per salt."
        )
    return _salted_join(
        left, right, on, how, hot or SkewedKeys(left.select(*columns(on)))
    ).drop(SALT)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = 1000
) -> DataFrame:
    """Inner-join two tables where a key may have many distinct rows on both sides.

    On each side, the rows of such a key are hashed into buckets of about ``tile_rows`` rows, and each pair of buckets
    gets its own join key. A task therefore produces at most one bucket pair (tile) of the key's output at a time.
    """
    on = list(on)
    sides = {"_left": left, "_right": right}
    keys = left.select(*columns(on), F.lit("_left").alias("_side")).union(
        right.select(*columns(on), F.lit("_right"))
    )
    bucket_counts = {
        f"{side}_strips": F.ceil(F.count_if(F.col("_side") == side) / tile_rows)
        for side in sides
    }
    hot_keys = (
        keys.groupBy(*columns(on))
        .agg(*alias_columns(bucket_counts))
        .filter(F.col("_left_strips") * F.col("_right_strips") > 1)
    )
    hot_keys = materialize(hot_keys)

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        num_buckets, num_replicas = (
            F.coalesce(f"{name}_strips", F.lit(1)) for name in (side, other_side)
        )
        bucket_id = F.pmod(F.xxhash64(*columns(sides[side].columns)), num_buckets)
        salted_df = skew_join(sides[side], hot_keys, on, "left").withColumn(
            side, bucket_id
        )
        return salted_df.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), num_replicas - 1))
        ).drop(*bucket_counts)

    # Force a sort-merge join: broadcasting a small side would generate all pairs in the other side's existing tasks.
    return (
        salt_and_replicate("_left", "_right")
        .join(salt_and_replicate("_right", "_left").hint("merge"), [*on, *sides])
        .drop(*sides)
    )


def merge(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "inner",
    suffixes: tuple[str, str] = ("_left", "_right"),
    null_safe: bool = False,
) -> DataFrame:
    """Run :func:`skew_join` on tables that may have different key names or overlapping column names.

    ``on`` may map left key names to right key names. Other columns present on both sides are renamed with
    ``suffixes``. If ``null_safe`` is set, null keys match each other.
    """
    keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    overlap = set(left.columns) & (set(right.columns) - set(keys.values()))
    left = left.withColumnsRenamed(
        {name: name + suffixes[0] for name in overlap - set(keys)}
    )
    renames = {name: name + suffixes[1] for name in overlap} | {
        right_key: left_key for left_key, right_key in keys.items()
    }
    right = right.toDF(*[renames.get(name, name) for name in right.columns])
    if not null_safe:
        return skew_join(left, right, list(keys), how)
    left, right = (
        side.withColumn("_key", F.struct(*columns(keys))) for side in (left, right)
    )
    return skew_join(left, right.drop(*keys), ["_key"], how).drop("_key")


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its join ``keys`` and default column values for unmatched fact rows."""

    name: str
    table: DataFrame
    keys: Sequence[str]
    defaults: Mapping[str, object] | None = None


def enrich(
    facts: DataFrame, dimensions: Sequence[Dimension], hot: SkewedKeys | None = None
) -> DataFrame:
    """Left-join dimensions in order; later joins may use columns added by earlier ones.

    If ``hot`` is provided for key columns common to all joins, the fact table is salted once for the whole chain, and
    consecutive joins on the same keys share one shuffle.
    """
    join_fn = skew_join if hot is None else _salted_join
    for dimension in dimensions:
        facts = join_fn(facts, dimension.table, dimension.keys, "left", hot)
        if dimension.defaults:
            facts = facts.fillna(dict(dimension.defaults))
    return facts.drop(SALT)


def with_scalar_columns(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, using a scalar subquery instead of a join."""
    subquery = single_row_df.select(F.struct(*columns(single_row_df.columns))).scalar()
    return df.withColumn("_row", subquery).select(*columns(df.columns), "_row.*")


def with_aggregates(
    df: DataFrame,
    agg_exprs: Mapping[str, Column],
    by: Sequence[str] = (),
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Add global or per-group aggregates to every row. Null keys form their own group.

    Aggregates are computed over ``fit_on`` if provided. They are joined back because a window would move each group
    into a single task. This reads ``df`` twice, so checkpoint inputs that are expensive to compute.
    """
    agg_df = (
        (df if fit_on is None else fit_on)
        .groupBy(*columns(by))
        .agg(*alias_columns(agg_exprs))
    )
    return (
        merge(df, with_size_estimate(agg_df), by, "left", null_safe=True)
        if by
        else with_scalar_columns(df, agg_df)
    )


def find_duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, ignoring keys that contain nulls."""
    duplicate_keys = (
        df.groupBy(*columns(keys))
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .drop("_rows")
    )
    return skew_join(df, with_size_estimate(duplicate_keys), keys, "left_semi").select(
        *columns(df.columns)
    )


def aligned_ratio(
    numerator_df: DataFrame,
    denominator_df: DataFrame,
    on: Sequence[str],
    numerator: str,
    denominator: str,
    name: str = "ratio",
    missing: float | None = None,
) -> DataFrame:
    """Divide two series with one row per key. Unmatched keys get ``missing``, or are dropped if it is None."""
    joined_df = numerator_df.join(
        denominator_df, list(on), "inner" if missing is None else "full"
    )
    is_missing = to_column(numerator).isNull() | to_column(denominator).isNull()
    return joined_df.withColumn(
        name, F.when(is_missing, missing).otherwise(ratio(numerator, denominator))
    )
