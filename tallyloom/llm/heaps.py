"""Salting of hot keys for hash partitioning.

Rows with a duplicate or null id share the same hash key (``draw``). A hot key would overload the task it is assigned
to, so each of its rows is salted with a new key. All other rows keep their keys, and their texts are not shuffled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import total
from tallyloom.operators.joins import SkewedKeys, skew_join
from tallyloom.operators.ranking import with_row_number
from tallyloom.runtime import materialize

# Per-row overhead in a task, excluding the text. It also bounds the number of empty texts per task.
ROW_BYTES = 128
# A duplicated key is hot if its rows would fill more than this fraction of a task.
HOT_KEY_SHARE = 1 / 4


class SaltedRows(NamedTuple):
    """All ``rows`` with their final hash keys, the row ``counts`` per key, and the salted rows (``redrawn``)."""

    rows: DataFrame
    counts: DataFrame
    redrawn: DataFrame


class PartitionStats:
    """A table's row count (``rows``) and ``size`` in bytes, aggregated per hash key (``draw``) in one scan."""

    def __init__(self, hashed_df: DataFrame, text: str):
        row_size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES
        self._drawn = hashed_df
        self._draws = materialize(
            hashed_df.groupBy("draw").agg(
                F.count("*").alias("rows"), F.sum(row_size).alias("size")
            )
        )
        max_duplicate_size = F.max(F.when(F.col("rows") > 1, F.col("size")))
        self.rows, self.size, self._heaviest_repeat = self._draws.agg(
            total("rows"), total("size"), max_duplicate_size
        ).first()

    def spread(self, task_bytes: float, tie_break: Column | None = None) -> SaltedRows:
        """Salt hot keys so that each of their rows gets its own key, given a task capacity of ``task_bytes``.

        The salts are materialized, so a retried task sees the same keys. If ``tie_break`` orders the rows of a hot key,
        the salted keys are also independent of the input partitioning.
        """
        hashed_df = self._drawn
        max_key_bytes = task_bytes * HOT_KEY_SHARE
        if (self._heaviest_repeat or 0) <= max_key_bytes:
            return SaltedRows(hashed_df, self._draws.drop("size"), hashed_df.limit(0))
        is_hot_key = (F.col("rows") > 1) & (F.col("size") > max_key_bytes)
        hot_keys = materialize(self._draws.filter(is_hot_key).select("draw"))
        skewed_keys = SkewedKeys(hashed_df.select("draw"))
        hot_rows, other_rows = (
            skew_join(hashed_df, hot_keys, ["draw"], how, skewed_keys)
            for how in ("left_semi", "left_anti")
        )

        numbered = materialize(
            hot_rows.withColumn("number", F.monotonically_increasing_id())
        )
        if tie_break is not None:
            with_sort_keys = numbered.withColumnRenamed("number", "arrival").withColumn(
                "tie", tie_break
            )
            numbered = with_row_number(
                with_sort_keys, ["draw", "tie", "arrival"], "number"
            )
        salted = numbered.withColumn("draw", F.xxhash64("draw", "number")).select(
            hashed_df.columns
        )
        counts = (
            self._draws.filter(~is_hot_key)
            .drop("size")
            .union(salted.select("draw", F.lit(1)))
        )
        return SaltedRows(other_rows.unionByName(salted), counts, salted)
