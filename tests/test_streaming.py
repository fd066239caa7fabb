"""Test that streaming results match batch results regardless of micro-batch boundaries or a mid-batch crash."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyloom.plans.trips.cleaning import valid_trips
from tallyloom.sources.tables import raw_path, read_raw
from tallyloom.streaming import trips
from tallyloom.streaming.arrivals import FileStreamSource
from tallyloom.streaming.balances import balances, start_balances, transaction_balances
from tallyloom.streaming.upserts import UpsertTable
from tests.support import assert_rows, run_sql


def replay_with_simulated_crash(
    spark, start_query, source_path: str, base_dir: Path
) -> str:
    """Stream a table in two halves, deleting the first run's commit log to simulate a crash just before commit."""
    records = pq.read_table(source_path)
    landing_dir = base_dir / "landing"
    output_dir = base_dir / "output"
    landing_dir.mkdir()
    pq.write_table(records[: len(records) // 2], landing_dir / "first.parquet")
    start_query(
        spark, FileStreamSource(str(landing_dir)), str(output_dir)
    ).awaitTermination()
    for commit_file in (output_dir / "progress" / "commits").iterdir():
        commit_file.unlink()
    pq.write_table(records[len(records) // 2 :], landing_dir / "second.parquet")
    start_query(
        spark, FileStreamSource(str(landing_dir), files_per_batch=1), str(output_dir)
    ).awaitTermination()
    return str(output_dir)


def test_ingestion_writes_each_trip_exactly_once(spark, awkward, tmp_path):
    output = replay_with_simulated_crash(
        spark, trips.start_trip_intake, raw_path(awkward, "bike_trips"), tmp_path
    )
    raw_df = read_raw(spark, awkward, "bike_trips")
    accepted_df = trips.read_accepted_trips(spark, output)
    assert_rows(accepted_df.select("trip_id"), valid_trips(raw_df, []))
    assert_rows(
        accepted_df.union(trips.read_quarantined_trips(spark, output).drop("outcome")),
        raw_df.distinct(),
    )
    assert (
        trips.daily_outcomes(spark, output).agg(F.sum("trips")).first()[0]
        == raw_df.distinct().count()
    )


def test_station_hours_count_each_trip_exactly_once(spark, awkward, tmp_path):
    output = replay_with_simulated_crash(
        spark, trips.start_station_hours, raw_path(awkward, "bike_trips"), tmp_path
    )
    expected_sql = """
        SELECT from_station_id, date_trunc('hour', start_time), count(DISTINCT trip_id),
            count(DISTINCT trip_id) FILTER (user_type LIKE '%Subscriber%'),
            count(DISTINCT trip_id) FILTER (user_type LIKE '%Customer%')
        FROM bike_trips WHERE from_station_id IS NOT NULL GROUP BY ALL"""
    assert_rows(
        trips.station_hours(spark, output).read(), run_sql(awkward, expected_sql)
    )


def test_balance_updates_are_idempotent_on_replay(spark, awkward, tmp_path):
    output = replay_with_simulated_crash(
        spark, start_balances, raw_path(awkward, "shop_transactions"), tmp_path
    )
    assert_rows(
        balances(spark, output).read(),
        transaction_balances(read_raw(spark, awkward, "shop_transactions")),
    )


def test_balance_outcomes(table):
    rows = [(1, 2), (2, 2), (2, -1), (3, -2), (3, 2), (4, -1), (5, 0), (5, None)]
    df = table(
        "transaction_id int, qty int, amount double, tran_date date",
        [(*row, None, None) for row in rows],
    )
    outcomes_df = transaction_balances(df).select("transaction_id", "outcome")
    assert_rows(
        outcomes_df,
        enumerate(
            ["kept", "partly_returned", "fully_returned", "over_returned"], start=1
        ),
    )


def test_upserts_persist_across_snapshots_and_replays(spark, table, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), ["key"], batches_per_snapshot=2)
    batches = [
        [(1, "old"), (2, "old"), (3, "old")],
        [(2, "new")],
        [(3, None), (4, "new")],
    ]
    for batch_id in (0, 1, 1, 2):
        upsert_table.upsert(table("key int, value string", batches[batch_id]), batch_id)
    assert_rows(upsert_table.read(), [(1, "old"), (2, "new"), (3, None), (4, "new")])
    assert not any(
        "000000000000-changes" in path for path in upsert_table.read().inputFiles()
    )
