"""A directory-backed table store for publishing job results and sharing them with downstream jobs."""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from tallyloom.runtime import run_concurrently, new_scratch_path
from tallyloom.sources.delimited import write_csv
from tallyloom.sources.folders import list_dir, exists, count_files_and_bytes
from tallyloom.sources.literals import literal_table
from tallyloom.sources.tables import RAW_SCHEMAS, raw_path

INPUTS_FOLDER = "run_inputs"
_METADATA_SCHEMA = "name string, value string"
# Force the _SUCCESS marker: some clusters disable it, and no table counts as committed without it.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class MissingTableError(LookupError):
    """Raised when no committed table has the requested name."""


class TableExistsError(FileExistsError):
    """Raised on an attempt to overwrite a committed table. Committed tables are immutable."""


class RunMismatchError(ValueError):
    """Raised when a job's input data or options differ from those used to build the stored tables."""


class TableStore:
    """A store of named tables under one root directory, on any file system that Spark can write to.

    Each write goes to a new ``ROOT/NAME/attempt-ID`` directory and is committed only once Spark writes its
    ``_SUCCESS`` marker. An interrupted job therefore never exposes a partial table, and nothing is ever renamed,
    overwritten or deleted. A root belongs to a single job run: rerunning the job with the same root resumes that run.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the store at ``root``, which defaults to a new scratch path under the checkpoint directory."""
        self.spark = spark
        self.root = root or new_scratch_path(spark, "output")
        self._is_named = bool(root)

    def bind(self, inputs: Mapping[str, object]) -> None:
        """Record the run's inputs, raising :class:`RunMismatchError` if any differs from its recorded value.

        Committed tables are reused as is, so without this check changed inputs would silently return stale results.
        """
        if not self._is_named:
            return
        metadata_store = TableStore(self.spark, f"{self.root}/{INPUTS_FOLDER}")
        paths = list(filter(None, map(metadata_store.path, metadata_store.names())))
        recorded = (
            dict(self.spark.read.schema(_METADATA_SCHEMA).parquet(*paths).collect())
            if paths
            else {}
        )
        current = {
            name: json.dumps(value, sort_keys=True) for name, value in inputs.items()
        }
        changed = sorted(
            name
            for name in current.keys() & recorded.keys()
            if current[name] != recorded[name]
        )
        if changed:
            raise RunMismatchError(
                f"{self.root} holds a run that differs in {', '.join(changed)}. Use a new folder."
            )
        if new_inputs := current.items() - recorded.items():
            metadata_store.write(
                uuid.uuid4().hex,
                literal_table(self.spark, new_inputs, _METADATA_SCHEMA).coalesce(1),
            )

    def bind_sources(self, paths: Mapping[str, str]) -> None:
        """Record each source's file count and size with :meth:`bind`. Sources that no longer exist are skipped."""
        if self._is_named:
            self.bind(
                {
                    name: count_files_and_bytes(self.spark, path)
                    for name, path in paths.items()
                    if exists(self.spark, path)
                }
            )

    def bind_options(self, table: str, **options: object) -> None:
        """Record a table's build options with :meth:`bind`."""
        self.bind({f"{option} of {table}": value for option, value in options.items()})

    def names(self) -> list[str]:
        """List all table names, including those of uncommitted tables."""
        return list_dir(self.spark, self.root)

    def path(self, name: str) -> str | None:
        """Return the directory of the committed table, or None if there is none."""
        attempts = (
            f"{self.root}/{name}/{attempt}"
            for attempt in list_dir(self.spark, f"{self.root}/{name}")
        )
        return next(
            (
                attempt
                for attempt in attempts
                if exists(self.spark, f"{attempt}/_SUCCESS")
            ),
            None,
        )

    def has(self, name: str) -> bool:
        """Return whether the table is committed."""
        return self.path(name) is not None

    def read(self, name: str) -> DataFrame:
        """Read a committed Parquet table."""
        path = self.path(name)
        if path is None:
            raise MissingTableError(f"{self.root} has no finished table {name}.")
        return self.spark.read.parquet(path)

    def name_of(self, df: DataFrame) -> str | None:
        """Return the table name if ``df`` is an unmodified read of a table in this store, otherwise None."""
        candidates = {
            PurePosixPath(file).parent.parent.name for file in df.inputFiles()[:1]
        } & set(self.names())
        return next(
            (
                name
                for name in candidates
                if self.has(name) and self.read(name).sameSemantics(df)
            ),
            None,
        )

    def _new_attempt(self, name: str) -> str:
        if self.has(name):
            raise TableExistsError(f"{self.root} already has a table {name}.")
        return f"{self.root}/{name}/attempt-{uuid.uuid4().hex}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new Parquet table and return a DataFrame backed by the written files."""
        path = self._new_attempt(name)
        df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_or_write(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read a table, building and writing it if needed. If another job commits it first, use that version."""
        if self.has(name):
            return self.read(name)
        df = build()
        try:
            return self.write(name, df)
        except TableExistsError:
            return self.read(name)

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write any uncommitted tables concurrently and return the stored version of every table."""
        stored = run_concurrently(
            self.spark,
            lambda name: self.read_or_write(name, lambda: tables[name]),
            tables,
        )
        return dict(zip(tables, stored))

    def export_csv(self, name: str, df: DataFrame) -> str:
        """Write a table as CSV with a header row, unless it is already committed, and return its directory."""
        if not self.has(name):
            write_csv(df, self._new_attempt(name), **_SUCCESS_MARKER_OPTIONS)
        return self.path(name)


def open_run_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    sources: Iterable[str] = tuple(RAW_SCHEMAS),
) -> TableStore:
    """Open the store at ``output``, raising :class:`RunMismatchError` if it was built from different source data."""
    store = TableStore(spark, output)
    store.bind_sources({name: raw_path(data_dir, name) for name in sources})
    return store


def read_stored_table(
    spark: SparkSession, data_dir: str, output: str | None, name: str
) -> DataFrame | None:
    """Read a table that an upstream job wrote to ``output``, or return None if the directory or table is missing."""
    if output and TableStore(spark, output).has(name):
        return open_run_store(spark, data_dir, output).read(name)
    return None
