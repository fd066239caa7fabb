"""Split batches of text into 64-bit word hashes without allocating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.arrays import (
    BASE,
    flatten_bytes,
    mix_hash64,
    lengths_to_offsets,
    concat_ranges,
)

SPACE = ord(" ")
# Byte translation tables that map every separator to a space. The first also lowercases ASCII letters.
ALPHANUMERIC_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else SPACE for code in range(256)
).lower()
NON_WHITESPACE_TABLE = bytes(
    SPACE if chr(code) in string.whitespace else code for code in range(256)
)
BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordHashes(NamedTuple):
    """Flattened word hashes in input order. The hashes for text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def _hash_spans(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    hashes = mix_hash64(
        uint64_view[starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_word_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, tail_counts)
    byte_offsets = concat_ranges(1, tail_counts) * 8
    tails = (
        uint64_view[starts[word_idx] + byte_offsets]
        & BYTE_PREFIX_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
    )
    hashes[long_word_idx] += np.add.reduceat(
        mix_hash64(mix_hash64(tails) + byte_offsets.view(np.uint64)),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return mix_hash64(hashes)


def _split(texts: pa.Array, translation_table: bytes) -> WordHashes:
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    )
    padded = data.tobytes().translate(translation_table) + b" " * 8
    is_word_byte = np.frombuffer(padded, np.uint8) != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    return WordHashes(
        _hash_spans(padded, starts, boundaries[1::2] - boundaries[0::2]),
        np.searchsorted(starts, offsets),
    )


def hash_whitespace_words(texts: pa.Array) -> WordHashes:
    """Hash words delimited by ASCII whitespace, preserving case and punctuation."""
    return _split(texts, NON_WHITESPACE_TABLE)


def hash_alphanumeric_words(texts: pa.Array) -> WordHashes:
    """Hash runs of ASCII letters, digits and non-ASCII characters, lowercasing only ASCII letters."""
    return _split(texts, ALPHANUMERIC_TABLE)


def hash_unicode_words(texts: pa.Array) -> WordHashes:
    """Hash lowercased runs of Unicode letters, marks and digits."""
    return hash_alphanumeric_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " ")
    )


def window_hashes(words: WordHashes, width: int) -> tuple[WordHashes, np.ndarray]:
    """Return the hash and starting word index of each n-gram of ``width`` words. N-grams never span texts."""
    counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    rolling_hashes = np.zeros(max(len(words.hashes) - width + 1, 0), np.uint64)
    for i in range(width):
        rolling_hashes *= BASE
        rolling_hashes += words.hashes[i : i + len(rolling_hashes)]
    return (
        WordHashes(mix_hash64(rolling_hashes[starts]), lengths_to_offsets(counts)),
        starts,
    )
