"""Load the health records warehouse from CSV exports and open it for reporting."""

import threading
import uuid
from collections.abc import Collection, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.folders import absolute_path
from tallyloom.sources.tables import raw_path, raw_schema
from tallyloom.sources.warehouse import LakeWarehouse, Warehouse, bulk_load

HEALTH_TABLES = ("patients", "patient_conditions", "patient_observations")
TABLE_PREFIX = "df_"
# Range partition columns for reading the loaded tables from a database over parallel connections.
SPLIT_COLUMNS = {
    "df_patients": "birth_date",
    "df_patient_conditions": "start_date",
    "df_patient_observations": "obs_date",
}

# Spark's existence check and table creation are not atomic, so concurrent report threads need a lock.
_CATALOG_LOCK = threading.Lock()


def load_health_records(
    warehouse: Warehouse,
    source_dir: str,
    table_names: Sequence[str] = HEALTH_TABLES,
    stop_after: str | None = None,
    line_breaks: Collection[str] | None = None,
) -> DataFrame:
    """Load the named CSV exports, or resume an interrupted load, and return the audit rows."""
    schemas = {name: raw_schema(name) for name in HEALTH_TABLES}
    return bulk_load(
        warehouse,
        source_dir,
        table_names,
        schemas,
        TABLE_PREFIX,
        stop_after,
        line_breaks,
    )


def open_health_records(
    spark: SparkSession, data_dir: str, table_names: Sequence[str] = HEALTH_TABLES
) -> Warehouse:
    """Return a warehouse that exposes the raw Parquet data as external tables, under the same names a load uses.

    The schema name is derived from the data directory, so repeated runs add no new catalog entries.
    """
    dir_id = uuid.uuid5(uuid.NAMESPACE_URL, absolute_path(spark, data_dir))
    with _CATALOG_LOCK:
        warehouse = LakeWarehouse(spark, f"health_{dir_id.hex}")
        for name in table_names:
            warehouse.attach(
                TABLE_PREFIX + name, raw_path(data_dir, name), raw_schema(name)
            )
    return warehouse


def health_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a loaded table by its unprefixed export name."""
    return warehouse.read_table(TABLE_PREFIX + name)


def body_weights(
    warehouse: Warehouse, access_mode: Literal["table", "query"] = "table"
) -> DataFrame:
    """Read body weight observations in kilograms, by filtering the table or running a SQL query in the warehouse."""
    selected_cols = ["patient_id", "obs_date", "obs_code", "obs_value"]
    predicate = "description = 'Body Weight' AND obs_units = 'kg'"
    if access_mode == "table":
        return (
            health_table(warehouse, "patient_observations")
            .filter(predicate)
            .select(*selected_cols)
        )
    table = f"{warehouse.schema}.{TABLE_PREFIX}patient_observations"
    return warehouse.read_query(
        f"SELECT {', '.join(selected_cols)} FROM {table} WHERE {predicate}"
    )
