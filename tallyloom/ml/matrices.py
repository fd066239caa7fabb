"""Process feature vectors as NumPy matrices on executors, for iterative algorithms that aggregate over all rows."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.ml.features import FEATURES_COL
from tallyloom.runtime import materialize

ROWS_PER_BLOCK = 4096
SUMS_PER_TASK = 32
# Maximum unpacked size of the vectors in each block file. Spark distributes the files across tasks.
FILE_BYTES = 8 * 1024 * 1024

BlockAggregator = Callable[[np.ndarray, np.ndarray], np.ndarray]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _to_vectors(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel()
    )


def seeded_uniforms(
    rows: np.ndarray, seed: int | Sequence[int], streams: int = 1
) -> np.ndarray:
    """Return a uniform value in (0, 1] per row and stream, determined only by the row's values and the seed.

    Values are rounded to single precision, because the last digits of a floating-point sum depend on summation order.
    """
    bits = (rows.round(12).astype(np.float32).astype(float) + 0.0).view(np.uint64)
    multipliers = (
        np.random.default_rng(seed).integers(
            2**63, size=(rows.shape[1], streams), dtype=np.uint64
        )
        * 2
        + 1
    )
    hashes = pd.util.hash_array(((bits ^ (bits >> 32)) @ multipliers).ravel())
    return ((hashes >> 11) + 1).reshape(len(rows), streams) / 2**53


def map_vectors(func: Callable[[np.ndarray], np.ndarray]) -> Column:
    """An ``array<double>`` per row, from a function that maps a batch of feature vectors to a matrix."""

    @F.arrow_udf("array<double>")
    def mapped(vectors: pa.Array) -> pa.Array:
        return _to_vectors(
            func(to_matrix(vectors)).astype(float).reshape(len(vectors), -1)
        )

    return mapped(FEATURES_COL)


def _to_block(payload: bytes) -> pa.RecordBatch:
    return pa.record_batch([pa.array([payload], pa.binary())], ["block"])


def _pack_matrix(rows: np.ndarray) -> bytes:
    """Serialise a matrix as its shape, a mask of 0/1 columns, the other columns, then the bit-packed 0/1 columns."""
    is_binary = ((rows == 0) | (rows == 1)).all(axis=0)
    parts = (
        np.array([*rows.shape, *is_binary], np.int64),
        rows.T[~is_binary],
        np.packbits(rows.T[is_binary] == 1),
    )
    return b"".join(part.tobytes() for part in parts)


def _unpack_matrix(block: pa.Buffer) -> np.ndarray:
    num_rows, width = np.frombuffer(block, np.int64, 2).tolist()
    is_binary = np.frombuffer(block, np.int64, width, offset=16) == 1
    num_binary = np.count_nonzero(is_binary)
    header_size = 8 * (2 + width)
    columns = np.empty((width, num_rows))
    float_values = np.frombuffer(
        block, float, (width - num_binary) * num_rows, header_size
    )
    bits = np.frombuffer(block, np.uint8)[header_size + float_values.nbytes :]
    columns[~is_binary] = float_values.reshape(-1, num_rows)
    columns[is_binary] = np.unpackbits(bits, count=num_binary * num_rows).reshape(
        -1, num_rows
    )
    return columns.T


def _aggregate_per_partition(
    blocks: DataFrame,
    seq_op: BlockAggregator,
    start: np.ndarray,
    decode: Callable[[pa.Buffer], np.ndarray] = np.frombuffer,
) -> DataFrame:
    """Reduce each partition to a single block with ``seq_op``, using ``start`` as the initial accumulator."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (decode(block.as_buffer()) for batch in batches for block in batch[0])
        yield _to_block(reduce(seq_op, values, start).tobytes())

    return blocks.mapInArrow(reduce_partition, blocks.schema)


class BlockedMatrix:
    """A DataFrame's feature vectors, packed into binary blocks to avoid per-row overhead on each pass.

    Blocks are stored in small files, so each pass uses all cores and task input is bounded regardless of the source
    partitioning. Inside a ``with`` block they are also cached on the executors, and only lost blocks are reread.
    """

    def __init__(self, df: DataFrame, width: int):
        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), ROWS_PER_BLOCK):
                    yield _to_block(
                        _pack_matrix(to_matrix(batch[0].slice(start, ROWS_PER_BLOCK)))
                    )

        self.width = width
        blocks_per_file = math.ceil(FILE_BYTES / (8 * max(width, 1) * ROWS_PER_BLOCK))
        self._blocks = materialize(
            df.select(FEATURES_COL).mapInArrow(pack_blocks, "block binary"),
            blocks_per_file,
        )
        self._tasks = self._blocks.rdd.getNumPartitions()

    def __enter__(self) -> "BlockedMatrix":
        self._blocks.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def _fold(
        self, seq_op: BlockAggregator, comb_op: BlockAggregator, start: np.ndarray
    ) -> np.ndarray:
        """Aggregate each partition and merge the partial results, using a tree reduction if there are many."""
        partials_df, num_partitions = (
            _aggregate_per_partition(self._blocks, seq_op, start, _unpack_matrix),
            self._tasks,
        )
        while num_partitions > SUMS_PER_TASK:
            num_partitions = math.ceil(num_partitions / SUMS_PER_TASK)
            partials_df = _aggregate_per_partition(
                partials_df.repartition(num_partitions), comb_op, start
            )
        return reduce(
            comb_op, (np.frombuffer(row.block) for row in partials_df.collect()), start
        )

    def total(
        self, statistic: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum a statistic of fixed shape over all blocks."""

        def accumulate(acc: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return acc + statistic(rows).ravel()

        return self._fold(accumulate, np.add, np.zeros(math.prod(shape))).reshape(shape)

    def lowest(
        self, score_fn: Callable[[np.ndarray], np.ndarray], count: int
    ) -> list[np.ndarray]:
        """Return the ``count`` lowest-scoring distinct rows for each output column of ``score_fn``, in one pass."""
        width = self.width

        def select_bottom_k(values: np.ndarray) -> list[np.ndarray]:
            rows = values.reshape(-1, width)
            return [
                rows[np.unique(scores, return_index=True)[1][:count]]
                for scores in score_fn(rows).T
            ]

        def merge_bottom_k(acc: np.ndarray, block: np.ndarray) -> np.ndarray:
            return np.concatenate(select_bottom_k(np.append(acc, block))).ravel()

        return select_bottom_k(self._fold(merge_bottom_k, merge_bottom_k, np.zeros(0)))
