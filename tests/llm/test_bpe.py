"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import json
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from tallyloom.llm import chunks
from tallyloom.llm.bpe import BytePairCodec, decode_ids, encode_texts
from tallyloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_digests
from tallyloom.llm.tables import read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, EDGE_CASE_ROWS, prose
from tests.support import assert_rows

both_tokenizers = pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])


@cache
def ours_and_theirs(name):
    definition = chunks.read_tokenizer(name)
    return BytePairCodec(definition), Tokenizer.from_str(definition)


def assert_same_results(encoder, name, texts):
    codec, reference = ours_and_theirs(name)
    ids, offsets = encoder(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected
    assert codec.decode(ids, offsets).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def chunk_encoder(name):
    codec, _ = ours_and_theirs(name)
    return chunks.ChunkEncoder(
        codec.encode, chunks.ChunkBoundaryFinder(codec.special_ids)
    )


@both_tokenizers
@settings(deadline=None, max_examples=200)
@given(EDGE_CASE_TEXTS)
def test_edge_case_texts_match_reference(name, texts):
    assert_same_results(chunk_encoder(name), name, texts)


@both_tokenizers
def test_first_two_unicode_planes_match_reference_regardless_of_unicode_version(name):
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    assert_same_results(
        chunk_encoder(name),
        name,
        [f"a{chr(code)}\u0301 {chr(code)}." for code in code_points],
    )


@both_tokenizers
def test_chunk_caching_and_eviction_do_not_change_results(name, monkeypatch):
    monkeypatch.setattr(chunks, "SLICE_BYTES", 1500)
    encoder = chunk_encoder(name)
    for seed in range(8):
        assert_same_results(
            encoder, name, [prose(seed), "a" * seed, "ab" * 41 + "." * seed]
        )


@both_tokenizers
def test_handles_edge_case_rows(odd, name):
    codec, reference = ours_and_theirs(name)
    encoded = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    assert_rows(encode_texts(odd, codec, with_decoded=True), expected)
    assert_rows(
        decode_ids(encode_texts(odd, codec), codec),
        [(doc_id, text) for doc_id, _, text in expected],
    )
    assert decode_ids(encode_texts(odd.limit(0), codec), codec).isEmpty()


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(table):
    codec, reference = ours_and_theirs(BYTE_TOKENIZER)
    partial_char_ids = reference.encode("😀").ids[:1]
    ids_df = table(
        "doc_id long, ids array<long>",
        [(1, None), (2, [0, None, -1, 2**40, 1]), (3, partial_char_ids)],
    )
    assert_rows(
        decode_ids(ids_df, codec),
        [(1, ""), (2, '!"'), (3, reference.decode(partial_char_ids))],
    )


def test_rejects_unsupported_pre_tokenizer():
    definition = json.loads(chunks.read_tokenizer(BYTE_TOKENIZER))
    with pytest.raises(ValueError, match="pre-tokenizer"):
        BytePairCodec(
            json.dumps(definition | {"pre_tokenizer": {"type": "Whitespace"}})
        )


def test_token_digests_match_reference(spark, tiny):
    (_, reference), expected = ours_and_theirs(WORD_TOKENIZER), []
    for row in read_corpus_table(spark, tiny, "documents").collect():
        ids = reference.encode(row.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *[sha256(text.encode()).hexdigest() for text in texts],
            )
        )
    assert_rows(token_digests(spark, tiny), expected)
