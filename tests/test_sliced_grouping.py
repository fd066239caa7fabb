"""Test that aggregating large tables in slices gives the same results as a single pass."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from tallyloom import runtime
from tallyloom.operators import quality
from tallyloom.plans.trips.cleaning import valid_trips
from tests.support import assert_rows


@pytest.fixture
def in_three_slices(spark, table, monkeypatch):
    """Return a factory that materializes a small table and lowers SLICE_BYTES to force three slices."""

    def create_table(schema, rows):
        df = runtime.materialize(table(schema, rows))
        bytes_per_task = (
            runtime.estimated_bytes(df) // spark.sparkContext.defaultParallelism
        )
        monkeypatch.setattr(runtime, "SLICE_BYTES", math.ceil(bytes_per_task / 3))
        return df

    return create_table


def count_file_scans(df):
    return df._jdf.queryExecution().sparkPlan().toString().count("FileScan")


def test_large_table_is_profiled_in_column_batches(in_three_slices):
    df = in_three_slices(
        "a int, b int, c int, d int", [(n, n % 2, None, n % 5) for n in range(20)]
    )
    actual = quality.profile(df).select(
        "column_name", "row_count", "missing_count", "distinct_count"
    )
    assert count_file_scans(actual) == 3
    assert_rows(
        actual, [("a", 20, 0, 20), ("b", 20, 0, 2), ("c", 20, 20, 0), ("d", 20, 0, 5)]
    )


def test_duplicate_rows_are_assigned_to_same_slice(in_three_slices):
    rows = [
        (n, value)
        for n in range(20)
        for value in (0.0, -0.0, None, math.nan, None, 1.5)
    ]
    actual = quality.duplicate_summary(in_three_slices("id int, value double", rows))
    assert count_file_scans(actual) == 3
    assert_rows(actual, [(120, 60, 40, 3, 60)])


def test_trip_slices_use_disjoint_partitions(in_three_slices):
    start = datetime.datetime(2019, 5, 1, 8)
    end = datetime.datetime(2019, 5, 1, 9)
    rows = [
        (n, start, end, user_type, 1990.0)
        for n in range(60)
        for user_type in ("Subscriber", " Subscriber ", None)
    ]
    schema = "trip_id long, start_time timestamp_ntz, end_time timestamp_ntz, user_type string, birth_year double"
    actual = valid_trips(in_three_slices(schema, rows), ["user_type", "age"])
    assert_rows(actual, [(n, "Member", 29) for n in range(60)])
    partition_slice_pairs = set(
        actual.select(
            F.spark_partition_id(), F.expr("pmod(xxhash64(trip_id), 3)")
        ).collect()
    )
    assert len(partition_slice_pairs) == len(
        {partition_id for partition_id, _ in partition_slice_pairs}
    )
