"""Read and write a tokenised corpus as range-coded blocks, ordered by document id.

Each block contains the token ids of consecutive whole documents and can be decoded and validated independently. Blocks
are stored one per row in uncompressed Parquet files, along with their document ids and lengths. This lets Spark commit
them like any other output on any file system, and lets readers skip to the blocks they need.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    split_by_size,
    split_text_batches,
)
from tallyloom.llm.chunks import SLICE_BYTES, ChunkEncoder, ChunkBoundaryFinder
from tallyloom.llm.range_coder import CorruptBlockError, compress_ids, decompress_ids
from tallyloom.llm.tables import select_id_and_text, count_rows_and_bytes
from tallyloom.runtime import materialize, task_count

BLOCKS_SCHEMA = "part int, start_in_part long, n_ids long, doc_ids array<long>, sizes array<long>, block binary"
IDS_PER_BLOCK = 1 << 21
CHUNKS_PER_CALL = 64
# Bounds on the text size per write task. Larger partitions have a smaller share of previously unseen words.
LEAST_PART_BYTES = 1 << 20
MOST_PART_BYTES = 96 << 20
# Blocks are already compressed, and large enough that the row group size must be checked after every row.
PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def build_tokenizers_encoder(definition: str) -> ChunkEncoder:
    """Build a ``tokenizers``-backed encoder that concatenates chunks wherever the tokenizer will split them again."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    splitter = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    is_supported = (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    if (
        not is_supported
        or tokenizer.normalizer
        or any(token.lstrip or token.rstrip for token in added_tokens.values())
    ):
        raise ValueError(
            "Token files need a byte-level tokenizer that keeps every byte of a text."
        )
    # A byte-level vocabulary uses one character per byte, so token lengths determine where each chunk's ids end.
    token_lengths = np.array(
        [len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())]
    )
    token_lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    boundary_finder = ChunkBoundaryFinder(
        token.content for token in added_tokens.values()
    )

    def encode(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(chunks)
        split_mask = ~boundary_finder(data)[offsets]
        split_mask[::CHUNKS_PER_CALL] = split_mask[-1] = True
        texts = to_binary_array(data, offsets[split_mask]).cast(pa.string()).to_pylist()
        ids_per_text = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        ids = np.fromiter(chain.from_iterable(ids_per_text), np.int32)
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
        )

    return ChunkEncoder(encode, boundary_finder)


def _encode_blocks(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    end_id: int,
    block_ids: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    encoder = build_tokenizers_encoder(definition)
    tokens_written = 0
    for batch in split_text_batches(batches, SLICE_BYTES):
        ids, offsets = encoder(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        sizes = np.diff(offsets) + 1
        offsets = lengths_to_offsets(sizes)
        for start, stop in split_by_size(
            sizes, math.ceil(len(ids) / math.ceil(len(ids) / block_ids))
        ):
            block_tokens = ids[offsets[start] : offsets[stop]]
            doc_metadata = batch["doc_id"][start:stop].to_pylist(), sizes[start:stop]
            row = (
                batch["part"][0].as_py(),
                tokens_written,
                len(block_tokens),
                *doc_metadata,
                compress_ids(block_tokens),
            )
            yield pa.record_batch([[value] for value in row], schema=schema)
            tokens_written += len(block_tokens)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenise each full text with a byte-level ``tokenizer`` (JSON), append ``end_id`` and write to a new directory.

    Texts are range-partitioned by ``doc_id`` in a single shuffle. A null or empty text is stored as just ``end_id``,
    and a text longer than ``block_ids`` tokens produces an oversized block. Null ids sort last. Rows with the same id
    are ordered by text hash and can span tasks, so a skewed id is still distributed. Duplicate rows are preserved and
    other columns are ignored. Empty input produces a directory with no blocks.
    """
    build_tokenizers_encoder(tokenizer)
    num_partitions = task_count(
        docs.sparkSession,
        count_rows_and_bytes(docs)[1],
        LEAST_PART_BYTES,
        MOST_PART_BYTES,
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    # Duplicate rows can appear in any order, so use the input partition id as a tiebreaker to split them across ranges.
    partitioned_df = (
        select_id_and_text(docs)
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(num_partitions, *sort_keys, "origin")
    )
    sorted_df = partitioned_df.drop("origin").sortWithinPartitions(*sort_keys)
    schema = to_arrow_schema(StructType.fromDDL(BLOCKS_SCHEMA))
    encode = partial(
        _encode_blocks,
        definition=tokenizer,
        end_id=end_id,
        block_ids=block_ids,
        schema=schema,
    )
    blocks_df = sorted_df.withColumn("part", F.spark_partition_id()).mapInArrow(
        encode, BLOCKS_SCHEMA
    )
    blocks_df.write.options(**PARQUET_WRITE_OPTIONS).parquet(path)


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, sizes, block in zip(*batch.columns):
            ids = decompress_ids(block.as_py())
            offsets = lengths_to_offsets(sizes.values.to_numpy())
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "The lengths of a block's documents do not add up to its ids."
                )
            doc_metadata = {
                "doc_id": doc_ids.values,
                "start": start.as_py() + offsets[:-1],
                "n_tokens": sizes.values,
            }
            yield pa.record_batch(
                {**doc_metadata, "ids": to_binary_array(ids, offsets)}
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    The ids are little-endian uint32 values, readable with ``numpy.frombuffer``. A corrupt block fails the read.
    """
    blocks_df = spark.read.schema(BLOCKS_SCHEMA).parquet(path)
    # Only one row per write task, so the unpartitioned window is cheap.
    part_sizes_df = blocks_df.groupBy("part").agg(F.sum("n_ids").alias("size"))
    offsets_df = part_sizes_df.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"),
    )
    joined_df = blocks_df.join(materialize(offsets_df), "part")
    joined_df = joined_df.select(
        (F.col("before") + F.col("start_in_part")).alias("start"),
        "doc_ids",
        "sizes",
        "block",
    )
    return joined_df.mapInArrow(
        _decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )
