"""Shared fixtures for the Spark session and test data directories."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import build_session
from tallyloom.sources.literals import literal_table
from tests.awkward_tables import write_edge_case_tables, write_first_rows
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with daylight saving, to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    return build_session("tests", "local[*]", spark_conf)


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a small DataFrame from a schema and rows."""
    return lambda schema, rows: literal_table(spark, rows, schema)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE partition coalescing to mimic query plans for large inputs."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory, small: str) -> str:
    """Return the path to a copy of the small dataset with nulls, NaNs, duplicates, skewed keys and boundary values."""
    return write_edge_case_tables(small, str(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory, tiny: str) -> str:
    """Return the path to a dataset in which every raw table is empty."""
    return write_first_rows(tiny, str(tmp_path_factory.mktemp("empty")), 0)
