"""Exact corpus-wide word or n-gram counts, mapped back to the documents that contain them.

Exploding to one row per n-gram and joining back would shuffle many times the corpus size and cause skew on frequent
n-grams. Instead, documents are hash-partitioned into buckets (the ``slab`` column) of a few megabytes. Each bucket
pre-aggregates its n-grams and sends the sorted hashes, one packed block per hash range, to reducer groups that sum the
counts. Totals are returned in the same order, so responses need no keys.

Each group exchanges blocks with at most ``fan_out`` others. With more buckets than that, counts are merged over several
hops, as in a tree aggregation. This keeps blocks large, and even an n-gram that occurs in every document reaches a
group at most ``fan_out`` times.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyloom.llm.arrays import lengths_to_offsets, run_offsets
from tallyloom.operators.ranking import top_k_per_group
from tallyloom.runtime import shuffle_partitions

SLAB_BYTES, SMALLEST_SLAB_BYTES = 6 << 20, 1 << 17
MAX_FAN_OUT = 256
BLOCKS_SCHEMA = "slab int, sender int, block binary"


class KeyIndex:
    """An index of sorted distinct keys that maps between each key and its occurrences."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys, kind="stable")
        sorted_keys = keys[self.order]
        self.offsets = run_offsets(sorted_keys)
        self.keys = sorted_keys[self.offsets[:-1]]

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum per-occurrence values by key."""
        return np.add.reduceat(values[self.order], self.offsets[:-1], dtype=np.uint64)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Map per-key values back to each occurrence."""
        key_indices = np.empty(len(self.order), np.int32)
        key_indices[self.order] = np.repeat(
            np.arange(len(self.keys), dtype=np.int32), np.diff(self.offsets)
        )
        return values.take(key_indices, axis=0)


def _compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress a uint64 matrix by byte plane, so that unused high bytes take almost no space."""
    planes = np.ascontiguousarray(matrix, "<u8").view(np.uint8).T.tobytes()
    return np.array(matrix.shape, "<u4").tobytes() + pa.compress(
        planes, "zstd", asbytes=True
    )


def _decompress_matrix(block: bytes) -> np.ndarray:
    num_rows, num_cols = np.frombuffer(block, "<u4", 2).tolist()
    planes = np.frombuffer(
        pa.decompress(block[8:], num_rows * num_cols * 8, "zstd"), np.uint8
    )
    return planes.reshape(num_cols * 8, num_rows).T.copy().view("<u8")


def _blocks(
    receivers: Sequence[int], sender: int, payloads: Sequence[np.ndarray]
) -> pa.Table:
    values = [
        receivers,
        [sender] * len(receivers),
        [_compress_matrix(payload) for payload in payloads],
    ]
    return pa.table(
        values,
        pa.schema({"slab": pa.int32(), "sender": pa.int32(), "block": pa.binary()}),
    )


def _route_counts(
    rows: pa.Table,
    keys: np.ndarray,
    counts: np.ndarray,
    radix: int,
    hops: int,
    hop: int,
) -> pa.Table:
    """Split sorted keys and their counts into one block per receiver.

    Each hop replaces one digit of the sender's group id with the corresponding digit of the key's hash range.
    """
    sender = rows["slab"][0].as_py()
    stride = radix ** (hops - 1 - hop)
    key_range = ((keys >> np.uint64(32)).astype(np.int64) * radix**hops) >> 32
    receiver = (
        sender + (key_range // stride % radix - sender // stride % radix) * stride
    )
    offsets = run_offsets(receiver)
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    payload = np.column_stack([deltas, counts.astype(np.uint64)])
    return _blocks(
        receiver[offsets[:-1]],
        sender,
        [payload[start:stop] for start, stop in pairwise(offsets)],
    )


def _merge_counts(received: pa.Table) -> tuple[KeyIndex, np.ndarray, np.ndarray]:
    payloads = [_decompress_matrix(block.as_py()) for block in received["block"]]
    key_index = KeyIndex(
        np.concatenate([np.cumsum(payload[:, 0]) for payload in payloads])
    )
    sums = key_index.sum(np.concatenate([payload[:, 1:] for payload in payloads]))
    return key_index, sums, lengths_to_offsets([len(payload) for payload in payloads])


def _concat_totals(answers: pa.Table) -> np.ndarray:
    payloads = [
        _decompress_matrix(block.as_py())
        for block in answers.sort_by("sender")["block"]
    ]
    return np.concatenate(payloads) if payloads else np.zeros((0, 1), np.uint64)


def _build_responses(received: pa.Table, answers: pa.Table | None) -> pa.Table:
    key_index, sums, offsets = _merge_counts(received)
    totals = key_index.spread(sums if answers is None else _concat_totals(answers))
    return _blocks(
        received["sender"].to_pylist(),
        received["slab"][0].as_py(),
        np.split(totals, offsets[1:-1]),
    )


def _group_by_bucket(df: DataFrame, distinct_by: str | None = None) -> GroupedData:
    partitioned = df.repartitionById(shuffle_partitions(df.sparkSession), "slab")
    if distinct_by:
        partitioned = top_k_per_group(
            partitioned, ["slab", distinct_by], ["doc_id"], 1
        ).drop("place")
    return partitioned.groupBy("slab")


class HashBuckets:
    """Rows hash-partitioned by ``key`` into task-sized buckets, given their total text ``size`` in bytes.

    Rows are shuffled once, and every count and computation in the same query reuses that shuffle. If ``distinct_by`` is
    set, each bucket is deduplicated on that column before loading, keeping the row with the lowest ``doc_id``.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Column,
        size: int,
        slab_bytes: int = SLAB_BYTES,
        fan_out: int = MAX_FAN_OUT,
        distinct_by: str | None = None,
    ):
        parallelism = min(
            shuffle_partitions(rows.sparkSession), size // SMALLEST_SLAB_BYTES
        )
        target_buckets = max(math.ceil(size / slab_bytes), parallelism, 2)
        self._hops = math.ceil(math.log(target_buckets, fan_out))
        self._radix = math.ceil(target_buckets ** (1 / self._hops))
        bucket_id = F.pmod(F.xxhash64(key), self._radix**self._hops).cast("int")
        self._slabs = _group_by_bucket(rows.withColumn("slab", bucket_id), distinct_by)

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *prior_counts: DataFrame
    ) -> DataFrame:
        """Call ``func`` with each bucket's rows and, for each prior count, the global totals for that bucket's keys."""
        if not prior_counts:
            return self._slabs.applyInArrow(lambda rows: func(rows), schema)
        count_ids = range(len(prior_counts))
        responses = reduce(
            DataFrame.union,
            [prior_counts[i].withColumn("turn", F.lit(i)) for i in count_ids],
        )

        def apply_with_totals(rows: pa.Table, blocks: pa.Table) -> pa.Table:
            return func(
                rows,
                *[
                    _concat_totals(blocks.filter(pc.equal(blocks["turn"], i)))
                    for i in count_ids
                ]
            )

        return self._slabs.cogroup(_group_by_bucket(responses)).applyInArrow(
            apply_with_totals, schema
        )

    def count(
        self,
        count_func: Callable[..., tuple[np.ndarray, np.ndarray]],
        *prior_counts: DataFrame
    ) -> DataFrame:
        """Sum per-bucket counts across all buckets. The result can be passed to :meth:`apply`.

        ``count_func`` takes the same arguments as the :meth:`apply` callback and returns sorted distinct hashes along
        with one row of counts per hash.
        """
        radix, hops = self._radix, self._hops

        def tree_aggregate(sent: DataFrame, hop: int) -> DataFrame:
            received = _group_by_bucket(sent)
            if hop == hops:
                return received.applyInArrow(
                    lambda blocks: _build_responses(blocks, None), BLOCKS_SCHEMA
                )

            def merge_and_forward(blocks: pa.Table) -> pa.Table:
                key_index, sums, _ = _merge_counts(blocks)
                return _route_counts(blocks, key_index.keys, sums, radix, hops, hop)

            responses = tree_aggregate(
                received.applyInArrow(merge_and_forward, BLOCKS_SCHEMA), hop + 1
            )
            return received.cogroup(_group_by_bucket(responses)).applyInArrow(
                _build_responses, BLOCKS_SCHEMA
            )

        def send_partial_counts(rows: pa.Table, *totals: np.ndarray) -> pa.Table:
            return _route_counts(rows, *count_func(rows, *totals), radix, hops, 0)

        return tree_aggregate(
            self.apply(send_partial_counts, BLOCKS_SCHEMA, *prior_counts), 1
        )
