"""Arithmetic coding of token ids in independently decodable blocks.

A block's ids are split into equal-length lanes. Each lane has its own range coder, and all lanes share one adaptive
model that is reset for each block. Each vectorized NumPy step codes the next id in every lane.

Block layout (little-endian): the header described below, a zlib-compressed bitmap of the ids present, a 16-bit digit
count per lane, the 32-bit digits, and a CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

from tallyloom.llm.arrays import lengths_to_offsets, concat_ranges
from tallyloom.llm.context_mixing import ContextMixingModel

MAGIC = b"TLC1"
# Header fields: magic bytes, id count, lane count, bitmap size, and CRC-32 of the ids as uint32.
HEADER_FORMAT = "<4sIIII"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
IDS_PER_LANE = 256
# Ids must stay below this limit so that the model's probabilities fit in 30 bits.
ID_LIMIT = (1 << 19) - 1
FULL_RANGE = np.uint64((1 << 63) - 1)
LEAST_RANGE = np.uint64(1 << 31)
DIGIT_BITS = np.uint64(32)
KEPT_BITS = np.uint64(31)


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def _encode_lanes(
    steps: np.ndarray, model: ContextMixingModel
) -> tuple[np.ndarray, np.ndarray]:
    n_lanes = steps.shape[1]
    lane_capacity = len(steps) + 1
    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, FULL_RANGE)
    digits = np.zeros(n_lanes * lane_capacity, np.uint64)
    offsets = np.arange(n_lanes) * lane_capacity
    write_pos = offsets.copy()
    for symbols in steps:
        model.predict()
        start, size = model.interval(symbols)
        model.update(symbols)
        unit = width >> np.uint64(model.bits)
        low += unit * start.astype(np.uint64)
        width = unit * size.astype(np.uint64)
        renorm_lanes = np.flatnonzero(width < LEAST_RANGE)
        renorm_low = low[renorm_lanes]
        pos = write_pos[renorm_lanes]
        digits[pos], write_pos[renorm_lanes] = renorm_low >> KEPT_BITS, pos + 1
        low[renorm_lanes] = (renorm_low & LEAST_RANGE - np.uint64(1)) << DIGIT_BITS
        width[renorm_lanes] <<= DIGIT_BITS
    digits[write_pos] = (low + (LEAST_RANGE - np.uint64(1))) >> KEPT_BITS
    counts = write_pos + 1 - offsets
    digits = digits[concat_ranges(offsets, counts)]
    # Propagate the carry stored in each digit's 33rd bit. A lane encodes a value below 1, so no carry crosses lanes.
    while (carries := digits >> DIGIT_BITS).any():
        digits -= carries << DIGIT_BITS
        digits[:-1] += carries[1:]
    return counts, digits


def _decode_lanes(
    counts: np.ndarray, digits: np.ndarray, n_steps: int, model: ContextMixingModel
) -> np.ndarray:
    # Zero-pad each lane. The coder's 63-bit window is offset from the digit boundaries by one bit.
    offsets = lengths_to_offsets(counts + 1)
    padded = np.zeros(offsets[-1] + n_steps, np.uint64)
    padded[concat_ranges(offsets[:-1], counts)] = digits
    shifted = (padded[:-1] & np.uint64(1)) << KEPT_BITS | padded[1:] >> np.uint64(1)
    code = padded[offsets[:-1]] << KEPT_BITS | padded[offsets[:-1] + 1] >> np.uint64(1)
    read_pos = offsets[:-1] + 1
    width = np.full(len(counts), FULL_RANGE)
    steps = np.empty((n_steps, len(counts)), np.int32)
    for symbols in steps:
        model.predict()
        unit = width >> np.uint64(model.bits)
        symbols[:] = model.symbols_at((code // unit).astype(np.int32))
        start, size = model.interval(symbols)
        model.update(symbols)
        code -= unit * start.astype(np.uint64)
        width = unit * size.astype(np.uint64)
        renorm_lanes = np.flatnonzero(width < LEAST_RANGE)
        pos = read_pos[renorm_lanes]
        code[renorm_lanes], read_pos[renorm_lanes] = (
            code[renorm_lanes] << DIGIT_BITS | shifted[pos],
            pos + 1,
        )
        width[renorm_lanes] <<= DIGIT_BITS
    return steps


def compress_ids(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token ids into a single block."""
    if not len(ids) or ids.min() < 0 or ids.max() >= ID_LIMIT:
        raise ValueError(
            f"A block needs at least one id, and ids from 0 up to {ID_LIMIT}."
        )
    is_present = np.bincount(ids) > 0
    n_lanes = -(-len(ids) // IDS_PER_LANE)
    symbols = np.pad(
        (np.cumsum(is_present, dtype=np.int32) - 1).take(ids), (0, -len(ids) % n_lanes)
    )
    model = ContextMixingModel(int(is_present.sum()), n_lanes, decoding=False)
    counts, digits = _encode_lanes(symbols.reshape(n_lanes, -1).T.copy(), model)
    bitmap = zlib.compress(np.packbits(is_present).tobytes())
    header = struct.pack(
        HEADER_FORMAT,
        MAGIC,
        len(ids),
        n_lanes,
        len(bitmap),
        zlib.crc32(ids.astype("<u4")),
    )
    body = (
        header
        + bitmap
        + counts.astype("<u2").tobytes()
        + digits.astype("<u4").tobytes()
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def decompress_ids(block: bytes) -> np.ndarray:
    """Decompress a block into uint32 token ids, verifying the checksums of both the stored bytes and decoded ids."""
    if block[:4] != MAGIC or zlib.crc32(block[:-4]).to_bytes(4, "little") != block[-4:]:
        raise CorruptBlockError("The block's bytes do not match their checksum.")
    _, n_ids, n_lanes, bitmap_size, checksum = struct.unpack_from(HEADER_FORMAT, block)
    bitmap_end = HEADER_BYTES + bitmap_size
    alphabet = np.flatnonzero(
        np.unpackbits(
            np.frombuffer(zlib.decompress(block[HEADER_BYTES:bitmap_end]), np.uint8)
        )
    )
    counts = np.frombuffer(block, "<u2", n_lanes, bitmap_end).astype(np.int64)
    digits = np.frombuffer(block, "<u4", counts.sum(), bitmap_end + 2 * n_lanes)
    steps = _decode_lanes(
        counts,
        digits,
        -(-n_ids // n_lanes),
        ContextMixingModel(len(alphabet), n_lanes, decoding=True),
    )
    ids = alphabet.astype("<u4").take(steps.T.ravel()[:n_ids])
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum.")
    return ids
