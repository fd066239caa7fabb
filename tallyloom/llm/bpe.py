"""Byte-pair encoding (BPE) and decoding of a corpus with a pretrained vocabulary, using batched merge rounds."""

import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.llm.arrays import (
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    split_by_size,
    split_text_batches,
)
from tallyloom.llm.chunks import SLICE_BYTES, ChunkEncoder, ChunkBoundaryFinder
from tallyloom.llm.merge_rounds import MergeTable
from tallyloom.llm.tables import select_id_and_text

# The two pre-tokenization patterns used by public byte-level vocabularies: one keeps whitespace, the other drops it.
KEEP_SPACES_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
DROP_SPACES_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
IDS_PER_BATCH = 1 << 18
UNASSIGNED_CATEGORY = "Cn"


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: visible Latin-1 to itself, the rest sequentially from U+0100."""
    placeholders = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(placeholders)
        for byte in range(256)
    ]


def _normalisers(step: dict | None) -> list[Callable[[str], str]]:
    match step:
        case None:
            return []
        case {"type": "Sequence", "normalizers": steps}:
            return [*chain.from_iterable(map(_normalisers, steps))]
        case {"type": "NFC" | "NFD" as form}:
            return [partial(unicodedata.normalize, form)]
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return [partial(regex.compile(r"\s+").sub, " ")]
        case {"type": "Lowercase"}:
            # Vocabularies are lowercased per character, so bypass Python's Greek final-sigma rule.
            return [lambda text: text.replace("Σ", "σ").lower()]
    raise ValueError(f"The normalizer {step} is not supported.")


def _get_split_pattern(step: dict | None) -> str:
    match step:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return KEEP_SPACES_PATTERN
        case {
            "pretokenizers": [
                split,
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            if split == {
                "type": "Split",
                "pattern": {"Regex": DROP_SPACES_PATTERN},
                "behavior": "Removed",
                "invert": True,
            }:
                return DROP_SPACES_PATTERN
    raise ValueError(f"The pre-tokenizer {step} is not supported.")


class PreTokenizer:
    """Normalizes text and splits it into words. BPE merges never cross word boundaries.

    Python and the ``tokenizers`` library use different Unicode versions, so they can disagree on whether a recently
    added character is a letter, has a lowercase form or is a combining mark. Text containing any character added after
    Unicode 3.2 therefore falls back to the library.
    """

    def __init__(self, config: dict):
        self._normalisers = _normalisers(config["normalizer"])
        self._pattern = regex.compile(_get_split_pattern(config["pre_tokenizer"]))
        empty_vocab_config = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(config | empty_vocab_config))

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or UNASSIGNED_CATEGORY not in map(
            unicodedata.ucd_3_2_0.category, text
        ):
            for normalize in self._normalisers:
                text = normalize(text)
            return self._pattern.findall(text)
        if self._normalisers:
            text = self._library.normalizer.normalize_str(text)
        return [
            text[start:stop]
            for _, (start, stop) in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]


class BytePairCodec:
    """Byte-level BPE tokenizer that loads a ``tokenizers`` JSON definition and matches that library's output."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [
            key
            for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(key)
        ]
        unsupported += [
            key
            for token in added_tokens
            for key in ("single_word", "lstrip", "rstrip", "normalized")
            if token[key]
        ]
        if (
            unsupported
            or model["type"] != "BPE"
            or (config["decoder"] or {}).get("type") not in (None, "ByteLevel")
        ):
            raise ValueError(
                f"Only plain byte-level BPE is supported: {unsupported or model['type']}."
            )
        self._split = PreTokenizer(config)
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        vocab = model["vocab"]
        byte_chars = _bytes_to_unicode()
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))
        self._byte_ids = np.array([vocab[char] for char in byte_chars], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + word_suffix] for char in byte_chars], np.int32
        )

        # With no decoder configured, decoding joins the raw vocabulary tokens with spaces.
        self._joiner = b" " if config["decoder"] is None else b""
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_chars)}
        id_to_bytes = {
            i: (
                t.encode()
                if self._joiner
                else t.translate(char_to_byte).encode("latin-1")
            )
            for t, i in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self._spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        )

    def __len__(self) -> int:
        return len(self._spellings)

    def _encode_ordinary(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = list(map(self._split, texts))
        data, offsets = flatten_bytes(pa.array(chain.from_iterable(words), pa.string()))
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        ids, lengths = self._merges.merge(symbols, np.diff(offsets))
        return ids, np.diff(
            lengths_to_offsets(lengths)[lengths_to_offsets(list(map(len, words)))]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more texts as flattened token ids and per-text counts. Special tokens map to their own ids."""
        strings = texts.to_pylist()
        if not self._special.search("".join(strings)):
            return self._encode_ordinary(strings)
        split_texts = [self._special.split(text) for text in strings]
        ids, lengths = self._encode_ordinary(
            [segment for parts in split_texts for segment in parts[0::2]]
        )
        next_special_ids = np.array(
            [
                self.special_ids.get(token, -1)
                for parts in split_texts
                for token in [*parts[1::2], None]
            ]
        )
        ids = np.insert(
            ids,
            np.cumsum(lengths)[next_special_ids >= 0],
            next_special_ids[next_special_ids >= 0],
        )
        return ids, np.diff(
            np.cumsum(lengths + (next_special_ids >= 0))[next_special_ids < 0],
            prepend=0,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode sequences of in-vocabulary token ids to text. Invalid UTF-8 is replaced with U+FFFD."""
        joined = pc.binary_join(
            to_list_array(self._spellings.take(ids), offsets), self._joiner
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids`` and, optionally, the round-tripped ``decoded`` text.

    Each task encodes each distinct word once, in batches of thousands, with no shuffle. Null and empty texts produce
    an empty list. Output is never truncated or padded, and no extra tokens are added. ``doc_id`` is passed through, so
    null ids and duplicate rows are preserved. Other columns are ignored, and empty input produces empty output.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(codec.encode, ChunkBoundaryFinder(codec.special_ids))
        for batch in split_text_batches(batches, SLICE_BYTES):
            all_ids, all_offsets = encoder(batch["text"])
            for start, stop in split_by_size(np.diff(all_offsets), IDS_PER_BATCH):
                ids = all_ids[all_offsets[start] : all_offsets[stop]]
                offsets = all_offsets[start : stop + 1]
                columns = {
                    "doc_id": batch["doc_id"][start:stop],
                    "ids": to_list_array(ids, offsets - offsets[0]),
                }
                if with_decoded:
                    columns["decoded"] = codec.decode(ids, offsets - offsets[0])
                yield pa.record_batch(columns)

    return select_id_and_text(docs).mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>" + ", decoded string" * with_decoded,
    )


def decode_ids(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text`` with special tokens included.

    Null and out-of-vocabulary token ids are skipped, and a null list decodes to an empty string.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["ids"]).to_numpy()
            for start, stop in split_by_size(lengths, IDS_PER_BATCH):
                texts = codec.decode(
                    batch["ids"][start:stop].flatten().to_numpy(),
                    lengths_to_offsets(lengths[start:stop]),
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:stop], "text": texts}
                )

    valid_ids = F.filter(
        F.coalesce("ids", F.array()),
        lambda token_id: token_id.between(0, len(codec) - 1),
    )
    cleaned_df = encoded_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        valid_ids.cast("array<int>").alias("ids"),
    )
    return cleaned_df.mapInArrow(decode_batches, "doc_id long, text string")
