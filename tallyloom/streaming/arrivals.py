"""Read a landing directory as a stream and start stateful queries on it."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyloom.sources.tables import RAW_SCHEMAS

# Late data is always accepted, so state is never evicted. RocksDB keeps it off-heap and uploads only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SETTINGS_LOCK = threading.Lock()


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a query can capture them at startup."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads Parquet files from a landing directory.

    Without a ``poll_interval`` such as ``'1 minute'``, a query processes the available files and then stops.
    ``state_partitions`` overrides the session's shuffle partition count and is fixed when a query first starts.
    """

    folder: str
    files_per_batch: int | None = None
    poll_interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read incoming files as a stream, using the declared schema of a raw table."""
        reader = spark.readStream.schema(RAW_SCHEMAS[table]).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, output: str
    ) -> StreamingQuery:
        """Start a query that checkpoints under ``output``, resuming from any existing checkpoint."""
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        settings = {
            key: spark.conf.get(key, value) for key, value in STATE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with _override_session_settings(spark, settings):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{output}/progress")
                .start()
            )
