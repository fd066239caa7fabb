"""Shared helpers for locating test data, querying it with DuckDB and comparing tables."""

import math
import os
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tallyloom.plans.equivalents import equivalent_sql
from tallyloom.sources.tables import RAW_SCHEMAS, raw_path


def data_folder(scale: str) -> str:
    """Return the raw data directory for a scale factor, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def submit_selected_jobs(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Run jobs concurrently, one per distinct ``name`` among the selected tests that use the requesting fixture.

    Jobs on small tables mostly wait on Spark, so running them concurrently is much faster.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in dict.fromkeys(test.callspec.params["name"] for test in tests)
        }


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the raw tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table in RAW_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{raw_path(data_dir, table)}')"
            )
        return conn.sql(query).to_arrow_table()


def write_modified_data_folder(
    data_dir: str, target_dir: Path, **select_clauses: str
) -> str:
    """Copy the raw tables, applying a DuckDB ``SELECT`` clause (without ``FROM``) to each named table."""
    target_dir.mkdir(exist_ok=True)
    for table in RAW_SCHEMAS:
        rows = run_sql(data_dir, f"FROM {table} {select_clauses.get(table, '')}")
        pq.write_table(rows, raw_path(str(target_dir), table))
    return str(target_dir)


def expected_frame(data_dir: str, name: str) -> pd.DataFrame:
    """Run the named reference query in DuckDB and return a pandas DataFrame."""
    return run_sql(data_dir, equivalent_sql(name)).to_pandas()


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(v), 0.0 if math.isnan(v) else float(f"{v:.9g}"))
        for v in row
        if isinstance(v, float)
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = (
        zip(*[column.to_pylist() for column in table.columns])
        if isinstance(table, pa.Table)
        else table
    )
    return sorted(map(tuple, rows), key=_sort_key)


def assert_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two tables have the same rows in any order, allowing for floating-point error."""
    actual, expected = _rows(actual), _rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}"
    for row, expected_row in zip(actual, expected):
        matches = len(row) == len(expected_row) and all(
            _values_match(*pair, tolerance) for pair in zip(row, expected_row)
        )
        assert matches, f"{row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that a result has the same columns, types and rows as the output of a DuckDB query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(actual, expected)
