"""Warehouse backends that support reading tables by name or SQL query and loading them from CSV sources."""

import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.columns import to_column, quote_identifier
from tallyloom.sources.delimited import read_csv
from tallyloom.sources.folders import absolute_path
from tallyloom.sources.literals import literal_table
from tallyloom.sources.store import MissingTableError, TableExistsError, TableStore


class Warehouse(ABC):
    """A single warehouse schema. Tables become visible only once fully written and are never overwritten."""

    def __init__(self, spark: SparkSession, catalog: str, schema: str):
        self.spark = spark
        self.schema = schema
        self._namespace = f"{quote_identifier(catalog)}.{quote_identifier(schema)}"

    def _qualified(self, name: str) -> str:
        return f"{self._namespace}.{quote_identifier(name)}"

    def has_table(self, name: str) -> bool:
        """Return whether a committed table with this name exists."""
        return self.spark.catalog.tableExists(self._qualified(name))

    def read_table(self, name: str) -> DataFrame:
        """Read a table by name, with predicate pushdown and column pruning."""
        if not self.has_table(name):
            raise MissingTableError(f"The schema {self.schema} has no table {name}.")
        return self.spark.table(self._qualified(name))

    def write_table(self, name: str, df: DataFrame) -> None:
        """Create a table from ``df``."""
        if self.has_table(name):
            raise TableExistsError(
                f"The schema {self.schema} already has a table {name}."
            )
        self._create(name, df)

    @abstractmethod
    def read_query(self, query: str) -> DataFrame:
        """Run a query in the warehouse's SQL dialect. Tables are referenced as ``schema.table``."""

    @abstractmethod
    def _create(self, name: str, df: DataFrame) -> None:
        """Write all rows before publishing the table under ``name``."""


class LakeWarehouse(Warehouse):
    """A warehouse of Parquet tables in a directory, registered in Spark's catalog. No server is required.

    The directory is the source of truth for committed tables, so a session with a new catalog rediscovers them.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str | None = None,
        location: str | None = None,
    ):
        """Open the warehouse, generating a unique ``schema`` or ``location`` if either is omitted."""
        super().__init__(
            spark, "spark_catalog", schema or f"warehouse_{uuid.uuid4().hex}"
        )
        self._store = TableStore(spark, location)
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._namespace} {self._location(self._store.root)}"
        )
        for name in self._store.names():
            if self._store.has(name) and not self.has_table(name):
                self.attach(name, self._store.path(name))

    def _location(self, path: str) -> str:
        escaped = (
            absolute_path(self.spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        return f"LOCATION '{escaped}'"

    def attach(self, name: str, path: str, schema: StructType | None = None) -> None:
        """Register Parquet files as an external table without copying them. Attaching again picks up new files."""
        table = self._qualified(name)
        columns_ddl = f"({schema.toNullable().toDDL()})" if schema else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} {columns_ddl} USING parquet {self._location(path)}"
        )
        self.spark.catalog.refreshTable(table)

    def read_query(self, query: str) -> DataFrame:
        return self.spark.sql(query)

    def _create(self, name: str, df: DataFrame) -> None:
        self._store.write(name, df)
        self.attach(name, self._store.path(name), df.schema)


class JdbcWarehouse(Warehouse):
    """A database schema that executors access over JDBC.

    ``options`` are passed to Spark's JDBC source, such as ``user`` and ``password``. ``split_by`` maps table names to
    partition columns; those tables are read in parallel using the given number of ``connections``.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        url: str,
        options: Mapping[str, str] | None = None,
        split_by: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.split_by = dict(split_by or {})
        self._connections = connections
        catalog = f"jdbc_{uuid.uuid4().hex}"
        super().__init__(spark, catalog, schema)
        self._options = {"url": url, **(options or {})}
        conf_prefix = f"spark.sql.catalog.{catalog}"
        spark.conf.set(
            conf_prefix,
            "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog",
        )
        for key, value in self._options.items():
            spark.conf.set(f"{conf_prefix}.{key}", value)

    def read_table(self, name: str) -> DataFrame:
        if name in self.split_by:
            return self.read_table_in_parallel(
                name, self.split_by[name], self._connections
            )
        return super().read_table(name)

    def read_table_in_parallel(
        self, name: str, partition_column: str, connections: int
    ) -> DataFrame:
        """Read a large table over multiple connections, range-partitioned on a numeric, date or timestamp column."""
        df = super().read_table(name)
        low, high = df.agg(
            F.min(to_column(partition_column)), F.max(to_column(partition_column))
        ).first()
        if low is None:
            return df
        options = {
            "partitionColumn": partition_column,
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": connections,
        }
        return self.spark.read.options(**options).table(self._qualified(name))

    def read_query(self, query: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc").options(**self._options, query=query).load()
        )

    def _create(self, name: str, df: DataFrame) -> None:
        staging_table = self._qualified(f"{name}_attempt_{uuid.uuid4().hex[:12]}")
        df.writeTo(staging_table).create()
        # Tasks commit independently, so a task that is retried after committing inserts duplicate rows.
        if self.spark.table(staging_table).count() != df.count():
            raise OSError(
                f"{staging_table} does not have the row count of its source and was not published."
            )
        self.spark.sql(
            f"ALTER TABLE {staging_table} RENAME TO {quote_identifier(self.schema)}.{quote_identifier(name)}"
        )


class LoadRecord(NamedTuple):
    """Audit record for one table load. ``status`` is 'loaded', 'exists' or 'failed'."""

    target_schema: str
    table_name: str
    status: str
    column_count: int | None = None
    column_names: str | None = None
    row_count: int | None = None
    write_seconds: float | None = None
    error: str | None = None


_AUDIT_SCHEMA = """
    target_schema string, table_name string, status string, column_count int, column_names string, row_count bigint,
    write_seconds double, error string"""


def load_table(
    warehouse: Warehouse,
    source: str,
    table: str,
    schema: StructType | None = None,
    line_breaks: bool | None = None,
) -> LoadRecord:
    """Load a CSV source unless its table exists, and return an audit record based on the stored table.

    Load failures are reported in the record instead of being raised.
    """
    status, write_seconds = "exists", None
    if not warehouse.has_table(table):
        start_time = time.monotonic()
        try:
            warehouse.write_table(
                table,
                read_csv(warehouse.spark, source, schema, line_breaks=line_breaks),
            )
        except (PySparkException, Py4JJavaError, ValueError, OSError) as error:
            return LoadRecord(warehouse.schema, table, "failed", error=str(error))
        status = "loaded"
        write_seconds = time.monotonic() - start_time
    df = warehouse.read_table(table)
    columns = df.columns
    return LoadRecord(
        warehouse.schema,
        table,
        status,
        len(columns),
        ",".join(columns),
        df.count(),
        write_seconds,
    )


def bulk_load(
    warehouse: Warehouse,
    source_dir: str,
    names: Sequence[str],
    schemas: Mapping[str, StructType] | None = None,
    prefix: str = "df_",
    stop_after: str | None = None,
    line_breaks: Collection[str] | None = None,
) -> DataFrame:
    """Load each ``NAME.csv`` into the table ``PREFIX + NAME`` sequentially, and return one audit row per source.

    A failed source does not block the others, and existing tables are skipped, so rerunning resumes a partial load.
    Types are inferred for sources without a schema. ``stop_after`` ends the run after the named source.
    ``line_breaks`` lists all sources with multiline values, which avoids scanning each source to detect them.
    """
    records = []
    for name in names:
        schema = (schemas or {}).get(name)
        is_multiline = None if line_breaks is None else name in line_breaks
        records.append(
            load_table(
                warehouse,
                f"{source_dir}/{name}.csv",
                prefix + name,
                schema,
                is_multiline,
            )
        )
        if name == stop_after:
            break
    return literal_table(warehouse.spark, records, _AUDIT_SCHEMA)
