"""Runtime utilities for jobs: shared storage, checkpointing, task sizing and concurrent actions."""

import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RELEASE_SECONDS = 30
_RELEASE_LOCK = threading.Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
# Maximum on-disk bytes a task should aggregate, since rows take over 10x their stored size in a hash table.
SLICE_BYTES = 16 * 1024 * 1024


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in this application's subdirectory of the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tallyloom-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss. Partitioning is preserved."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet for faster reads of large tables and accurate size statistics."""
    path = new_scratch_path(df.sparkSession, "table")
    (
        df.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else df.write
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For file sources, this is the compressed size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def with_size_estimate(df: DataFrame) -> DataFrame:
    """Ensure that an aggregated DataFrame has a size estimate suitable for join planning.

    Spark estimates an aggregate to be about as large as its input, and would shuffle the other side of the join before
    runtime statistics are available. The aggregate is therefore materialized unless its estimate is already within
    the broadcast threshold.
    """
    return df if fits_broadcast(df) else materialize(df)


def slice_count(df: DataFrame) -> int:
    """Return the number of slices needed to aggregate ``df``, assuming all rows may be distinct.

    The count is bounded by Spark's maximum input split size.
    """
    spark = df.sparkSession
    task_bytes = min(
        estimated_bytes(df) // spark.sparkContext.defaultParallelism,
        spark._jconf.filesMaxPartitionBytes(),
    )
    return max(1, math.ceil(task_bytes / SLICE_BYTES))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(
    spark: SparkSession,
    rows: int,
    fewest_per_task: int,
    most_per_task: int,
    shares: int = 1,
) -> int:
    """Return the number of tasks for ``rows`` rows: one per core, adjusted to respect the per-task row limits.

    ``shares`` splits the cores into that many equal groups, of which this workload gets one.
    """
    cores = math.ceil(spark.sparkContext.defaultParallelism / shares)
    return max(1, min(rows // fewest_per_task, cores), math.ceil(rows / most_per_task))


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Call ``action`` on each item in a thread pool, so that independent Spark jobs run concurrently."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Trigger periodic JVM garbage collection while the block runs, so that Spark cleans up unused shuffle files.

    Spark detects unused shuffles only through garbage collection, which it forces every 30 minutes unless the session
    was started with a different ``spark.cleaner.periodicGC.interval``. Overlapping blocks share one timer.
    """
    stop_event = threading.Event()

    def run_periodic_gc() -> None:
        with _RELEASE_LOCK:
            while not stop_event.wait(RELEASE_SECONDS):
                spark._jvm.System.gc()

    threading.Thread(target=run_periodic_gc, daemon=True).start()
    try:
        yield
    finally:
        stop_event.set()
