"""A keyed table sink for streaming upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import to_column, columns
from tallyloom.operators.reshape import union_labelled
from tallyloom.sources.store import MissingTableError, TableStore


class UpsertTable:
    """A keyed merge-on-read table, stored as a snapshot plus one delta per subsequent micro-batch.

    Each batch writes only its changed rows. Writes are idempotent: a batch replayed after a restart is not rewritten.
    A new snapshot is written every ``batches_per_snapshot`` batches to bound the number of deltas that readers merge.
    Data older than the latest snapshot is no longer read and can be expired by a storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        batches_per_snapshot: int = 20,
    ):
        self._store = TableStore(spark, path)
        self._keys = list(keys)
        self._batches_per_snapshot = batches_per_snapshot

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch containing one row per key. Pass this method to ``foreachBatch``."""
        delta_name = f"{batch_id:012d}-changes"
        if self._store.has(delta_name):
            # Streaming state advances only if the batch is computed, so evaluate it even though it is already stored.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._store.write(delta_name, batch_df)
        if (batch_id + 1) % self._batches_per_snapshot == 0:
            self._store.read_or_write(f"{batch_id:012d}-snapshot", self.read)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        dfs_newest_first = []
        for name in filter(self._store.has, reversed(self._store.names())):
            dfs_newest_first.append(self._store.read(name))
            if name.endswith("-snapshot"):
                break
        if not dfs_newest_first:
            raise MissingTableError(f"No batch has been stored in {self._store.root}.")
        column_names = dfs_newest_first[0].columns
        versions = union_labelled(dict(enumerate(dfs_newest_first)), "_age")
        agg_exprs = [
            F.min_by(to_column(name), "_age").alias(name)
            for name in column_names
            if name not in self._keys
        ]
        return (
            versions.groupBy(*columns(self._keys))
            .agg(*agg_exprs)
            .select(*columns(column_names))
        )
