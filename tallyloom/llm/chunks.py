"""Tokenizer-agnostic caching that encodes each distinct text chunk once per task.

Texts are split only at boundaries shared by the byte-level BPE pre-tokenization patterns: before ASCII whitespace that
follows a visible character, and before ASCII punctuation that follows an ASCII letter or digit. A text's token ids are
therefore the concatenation of its chunks' token ids.
"""

import os
import string
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from tallyloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    split_by_size,
)

# Texts are processed in slices of this size. A task clears its chunk cache once it exceeds twice this size.
SLICE_BYTES = 8 << 20
# Chunks are first deduplicated within pages, whose hash tables fit in the CPU cache.
PAGE_BYTES = 1 << 20
OTHER, LETTER, BLANK, MARK = range(4)
CHARACTER_CLASSES = {
    LETTER: string.ascii_letters + string.digits,
    BLANK: " \t\r\n",
    MARK: string.punctuation,
}


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition by path, or by name within ``directory`` (default: ``TOKENIZER_DIR``).

    The definition is serialized with the job, so executors do not need the file.
    """
    return (Path(directory or os.environ.get("TOKENIZER_DIR", "")) / name).read_text(
        encoding="utf-8"
    )


class ChunkBoundaryFinder:
    """Finds safe chunk boundaries in text, never splitting a special token."""

    def __init__(self, special_tokens: Iterable[str]):
        special_token_chars = {char for token in special_tokens for char in token[1:]}
        self._kinds = bytearray(256)
        for char_class, chars in CHARACTER_CLASSES.items():
            for char in chars:
                self._kinds[ord(char)] = (
                    OTHER
                    if char_class != LETTER and char in special_token_chars
                    else char_class
                )

    def __call__(self, data: np.ndarray) -> np.ndarray:
        """Return a boundary mask with one entry for the position before each byte and one for the end."""
        classes = np.frombuffer(data.tobytes().translate(self._kinds), np.uint8)
        # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
        is_visible = data > ord(" ")
        is_visible[1:] &= data[:-1] != 0xC2
        is_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (classes[1:] == BLANK) & is_visible[:-1] | (
            classes[1:] == MARK
        ) & (classes[:-1] == LETTER)
        return is_boundary


class ChunkEncoder:
    """Tokenizes texts through a chunk cache. ``encode`` must return flattened token ids and per-chunk counts."""

    def __init__(
        self,
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        boundary_finder: ChunkBoundaryFinder,
    ):
        self._encode = encode
        self._cutter = boundary_finder
        self._forget()

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into dictionary-encoded chunks and return them with per-text chunk offsets."""
        data, offsets = flatten_bytes(texts)
        is_boundary = self._cutter(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def _numbers(self, chunks: Sequence[pa.Array]) -> list[np.ndarray]:
        """Return each chunk's cache index, first encoding and caching any new chunks."""
        if self._known.nbytes > 2 * SLICE_BYTES:
            self._forget()
        dict_array = pa.concat_arrays([self._known, *chunks]).dictionary_encode()
        num_cached = len(self._known)
        self._known, new_chunks = dict_array.dictionary, dict_array.dictionary[
            num_cached:
        ].cast(pa.string())
        encoded = [
            self._encode(new_chunks[start:stop])
            for start, stop in split_by_size(
                np.diff(flatten_bytes(new_chunks)[1]), 1 << 17
            )
        ]
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *[
                    to_list_array(ids, lengths_to_offsets(counts))
                    for ids, counts in encoded
                ],
            ]
        )
        return np.split(
            dict_array.indices.to_numpy()[num_cached:],
            lengths_to_offsets(list(map(len, chunks)))[1:-1],
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more non-null texts as flattened token ids and per-text offsets."""
        lengths = np.diff(flatten_bytes(texts)[1])
        pages = [
            self._chunks(texts[start:stop])
            for start, stop in split_by_size(lengths, PAGE_BYTES)
        ]
        ids, counts = [], []
        for (chunks, offsets), cache_idx in zip(
            pages, self._numbers([chunks.dictionary for chunks, _ in pages])
        ):
            chunk_tokens = self._ids.take(cache_idx).take(chunks.indices)
            ids.append(chunk_tokens.values.to_numpy())
            counts.append(np.diff(chunk_tokens.offsets.to_numpy()[offsets]))
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))
