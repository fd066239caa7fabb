"""Test the external shuffle's invariants and compare it with a reference Fisher-Yates implementation."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.queries import shuffled_shards
from tallyloom.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS
from tests.support import assert_rows


def assert_balanced_contiguous_shards(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert {sizes[shard] for shard in range(num_shards)} <= {
        len(rows) // num_shards,
        len(rows) // num_shards + 1,
    }
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in range(num_shards) for n in range(sizes[s])
    ]


def test_permutations_match_sequential_fisher_yates(spark, table):
    sizes = {0: 1, 1: 2, 2: 7, 3: 3000}
    for bucket, size, positions in fisher_yates(
        table("bucket int, rows long", sizes.items()), seed=5
    ).collect():
        draws = (
            spark.range(size)
            .select(F.pmod(F.xxhash64(F.lit(5), F.lit(bucket), "id"), F.col("id") + 1))
            .collect()
        )
        permutation = list(range(size))
        for i, (j,) in enumerate(draws):
            permutation[i], permutation[j] = permutation[j], permutation[i]
        assert [permutation[position] for position in positions] == list(range(size))


def test_all_permutations_are_equally_likely(spark):
    buckets = spark.range(6000).selectExpr("int(id) AS bucket", "3L AS rows")
    counts = [
        row["count"]
        for row in fisher_yates(buckets, seed=1).groupBy("places").count().collect()
    ]
    assert len(counts) == 6 and all(880 < count < 1120 for count in counts)


def test_shuffle_distributes_duplicates_and_is_deterministic_per_seed(
    documents, as_if_large
):
    docs = documents(["copy"] * 400 + [f"text {n}" for n in range(603)])
    sharded_df = shuffle_into_shards(docs, 5, bucket_bytes=10_000)
    rows = sharded_df.collect()
    assert_balanced_contiguous_shards(rows, 5)
    assert all(
        55 < count < 105
        for count in Counter(row.shard for row in rows if row.text == "copy").values()
    )
    assert (
        abs(np.corrcoef([[row.doc_id, row.slot] for row in rows], rowvar=False)[0, 1])
        < 0.1
    )
    assert_rows(shuffle_into_shards(docs.repartition(3), 5, bucket_bytes=10_000), rows)
    assert (
        len(
            set(shuffle_into_shards(docs, 5, seed=1, bucket_bytes=10_000).collect())
            & set(rows)
        )
        < 10
    )


@pytest.mark.parametrize("repeated", [(7, "copy"), (None, None)])
def test_rows_with_same_id_and_text_are_distributed_evenly(table, repeated):
    input_rows = [(*repeated, "en", f"source {n % 2}") for n in range(400)]
    input_rows += [(n, f"text {n}", "en", "web") for n in range(603)]
    docs = table(DOCUMENTS_SCHEMA, input_rows)
    rows = shuffle_into_shards(docs, 5, bucket_bytes=10_000).collect()
    assert_rows([row[:4] for row in rows], input_rows)
    assert_balanced_contiguous_shards(rows, 5)
    assert all(
        55 < count < 105
        for count in Counter(row.shard for row in rows if row.source != "web").values()
    )
    assert_rows(shuffle_into_shards(docs.repartition(3), 5, bucket_bytes=10_000), rows)


def test_writes_all_edge_case_rows_in_slot_order(odd, tmp_path):
    written_df = write_shards(
        odd.withColumn("Slot", F.lit("old")), str(tmp_path / "shards"), 3
    )
    assert written_df.columns == [*odd.columns, "slot", "shard"]
    assert_rows(written_df.select("doc_id", "text", "lang", "source"), EDGE_CASE_ROWS)
    assert_balanced_contiguous_shards(written_df.collect(), 3)
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            n
            for file in sorted(shard_dir.glob("*.parquet"))
            for n in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("rows", [0, 2])
def test_fewer_rows_than_shards(documents, tmp_path, rows):
    written_rows = write_shards(
        documents(["text"] * rows), str(tmp_path / "shards"), 4
    ).collect()
    assert len(written_rows) == rows
    assert_balanced_contiguous_shards(written_rows, 4)


def test_report_lists_size_and_checksum_for_every_document(spark, tiny):
    report = shuffled_shards(spark, tiny)
    docs = pq.read_table(f"{tiny}/documents.parquet").to_pylist()
    expected = [
        (row["doc_id"], len(row["text"].encode()) + 8, zlib.crc32(row["text"].encode()))
        for row in docs
    ]
    assert_rows(report.select("doc_id", "size", "text_crc32"), expected)
    assert_balanced_contiguous_shards(report.collect(), 24)
