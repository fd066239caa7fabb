"""Test range-coded blocks and token files for lossless round trips and compression close to the source entropy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from tallyloom.llm import token_files
from tallyloom.llm.chunks import read_tokenizer
from tallyloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_file_index
from tallyloom.llm.range_coder import (
    ID_LIMIT,
    CorruptBlockError,
    compress_ids,
    decompress_ids,
)
from tallyloom.llm.tables import read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, EDGE_CASE_ROWS, prose
from tests.support import assert_rows


def spark_hash(text):
    return int.from_bytes(xxh64_digest(text.encode(), seed=42), "big", signed=True)


def reference_token_stream(rows):
    tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    offset = 0
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is None, row[0], spark_hash(row[1] or ""))
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


def bits_per_id(ids):
    block = compress_ids(np.array(ids))
    assert np.array_equal(decompress_ids(block), ids)
    return 8 * len(block) / len(ids)


@settings(deadline=None, max_examples=30)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, ID_LIMIT - 1), min_size=1, max_size=40),
    st.integers(1, 40),
)
def test_arbitrary_ids_round_trip(ids, repeats):
    bits_per_id(ids * repeats)


def test_largest_vocabulary_round_trips():
    assert bits_per_id(np.random.default_rng(1).permutation(ID_LIMIT)) < 21


def test_compression_adapts_to_each_context_order():
    rng, size = np.random.default_rng(2), 200_000
    assert bits_per_id(rng.geometric(0.5, size)) < 2.3
    transitions = rng.permutation(40).tolist()
    noise = rng.integers(40 * 20, size=size).tolist()
    for order in (1, 2):
        ids = [0, 1]
        for sample in noise:
            ids.append(sample if sample < 40 else transitions[sum(ids[-order:]) % 40])
        assert bits_per_id(ids) < 1.2


def test_detects_corrupt_blocks():
    # The block is corrupted on purpose.
    block = compress_ids(np.arange(300) % 17)
    for corrupt in [
        block[:-1],
        b"",
        *(
            block[:n] + bytes([block[n] ^ 4]) + block[n + 1 :]
            for n in range(len(block))
        ),
    ]:
        with pytest.raises(CorruptBlockError):
            decompress_ids(corrupt)


def test_chunked_tokenization_matches_full_text_tokenization():
    tokenizer_json = read_tokenizer(BYTE_TOKENIZER)
    encoder = token_files.build_tokenizers_encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(EDGE_CASE_TEXTS)
    def check(texts):
        ids, offsets = encoder(pa.array(texts))
        assert [seq.tolist() for seq in np.split(ids, offsets[1:-1])] == [
            tokenizer.encode(text).ids for text in texts
        ]

    check()


def test_edge_case_rows_round_trip_in_order_across_parts_and_blocks(
    spark, odd, documents, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "LEAST_PART_BYTES", 1000)
    texts = [prose(n) for n in range(60)]
    path = str(tmp_path / "tokens")
    docs = odd.unionByName(documents(texts), allowMissingColumns=True).repartition(5)
    token_files.write_token_files(
        docs, path, read_tokenizer(BYTE_TOKENIZER), end_id=2, block_ids=1500
    )
    num_parts, num_blocks = (
        spark.read.parquet(path).agg(F.count_distinct("part"), F.count("*")).first()
    )
    assert 1 < num_parts < num_blocks
    assert_rows(
        token_files.read_token_files(spark, path),
        reference_token_stream([*EDGE_CASE_ROWS, *enumerate(texts)]),
    )


def test_handles_empty_input_and_rejects_unsupported_tokenizers(
    spark, documents, tmp_path
):
    token_files.write_token_files(
        documents([]), str(tmp_path / "none"), read_tokenizer(BYTE_TOKENIZER), 2
    )
    assert token_files.read_token_files(spark, str(tmp_path / "none")).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        token_files.write_token_files(
            documents([]), str(tmp_path / "unfit"), read_tokenizer(WORD_TOKENIZER), 2
        )


def test_token_file_index_matches_reference_tokenizer(spark, tiny):
    expected = reference_token_stream(
        read_corpus_table(spark, tiny, "documents").collect()
    )
    assert_rows(
        token_file_index(spark, tiny),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )


@pytest.mark.parametrize(
    "text",
    [
        "'copy'",
        "repeat('copy ', 40)",
        "concat(id, repeat(' word', 40))",
        "concat(repeat('word ', 40), id)",
    ],
)
def test_skewed_doc_id_is_distributed_across_tasks(spark, tmp_path, monkeypatch, text):
    monkeypatch.setattr(token_files, "task_count", lambda *_: 4)
    docs = spark.range(200, numPartitions=8).selectExpr(
        "7L AS doc_id", f"{text} AS text"
    )
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, path, read_tokenizer(BYTE_TOKENIZER), end_id=2)
    part_counts = (
        spark.read.parquet(path)
        .selectExpr("part", "explode(doc_ids)")
        .groupBy("part")
        .count()
        .collect()
    )
    assert len(part_counts) == 4 and max(row["count"] for row in part_counts) <= 75
    assert_rows(
        token_files.read_token_files(spark, path),
        reference_token_stream(docs.collect()),
    )
