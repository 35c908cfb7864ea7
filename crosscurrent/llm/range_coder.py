"""An adaptive context-mixing range coder for one block of token ids.

A block is split into lanes of consecutive ids. Each lane has its own coder, and all lanes advance
in lockstep and share one ``ContextMixer``, so each step is a few vectorized operations. The model
is reset for each block and uses only integer arithmetic, so blocks are self-contained and decode
identically on any platform.

Layout (little-endian): a CRC-32 of the remaining bytes; the header (magic, number of ids, alphabet
size, CRC-32 of the ids); a 16-bit word count per lane; the lanes' 32-bit code words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from crosscurrent.llm.context_mixing import MAX_ALPHABET, TOTAL_BITS, ContextMixer
from crosscurrent.llm.tokens import ID_TYPE

_MAGIC = b"CMR1"
_HEADER = "<4sQII"
_IDS_PER_LANE = 512
_WORD = 1 << 32


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or decoded ids fail checksum verification."""


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = max(1, -(-n_ids // _IDS_PER_LANE))
    return n_lanes, -(-n_ids // n_lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress any number of token ids, each of which must be below ``MAX_ALPHABET``."""
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > MAX_ALPHABET:
        raise ValueError(f"Token ids must be below {MAX_ALPHABET}.")
    n_lanes, n_steps = _lane_shape(len(ids))
    padded = np.pad(ids.astype(np.int32), (0, n_lanes * n_steps - len(ids)))
    model = ContextMixer(alphabet_size, n_lanes, n_steps)
    low = np.zeros(n_lanes, np.uint64)
    range_size = np.full(n_lanes, _WORD**2 - 1, np.uint64)
    # A lane's words are the base-2**32 digits of one number; no carry reaches the spare first digit.
    digits = np.zeros((n_lanes, n_steps + 2), np.uint64)
    flat_digits = digits.reshape(-1)
    lane_offsets = np.arange(n_lanes) * (n_steps + 2)
    write_pos = lane_offsets.copy()

    def add_with_carry(delta: np.ndarray) -> None:
        np.add(low, delta, out=low)
        flat_digits[write_pos[low < delta]] += 1

    for symbols in padded.reshape(n_lanes, n_steps).T.copy():
        cum_freq, freq = model.encode(symbols)
        scale = range_size >> TOTAL_BITS
        add_with_carry(scale * cum_freq.astype(np.uint64))
        range_size = scale * freq.astype(np.uint64)
        renorm_lanes = np.flatnonzero(range_size < _WORD)
        write_pos[renorm_lanes] += 1
        flat_digits[write_pos[renorm_lanes]] = low[renorm_lanes] >> 32
        low[renorm_lanes] <<= 32
        range_size[renorm_lanes] <<= 32
    # The range is at least one word wide, so it contains a value whose low word is zero.
    add_with_carry(np.uint64(_WORD - 1))
    flat_digits[write_pos + 1] = low >> 32
    while len(overflow_pos := np.flatnonzero(flat_digits >= _WORD)):
        flat_digits[overflow_pos] -= _WORD
        flat_digits[overflow_pos - 1] += 1

    word_counts = write_pos + 1 - lane_offsets
    words = digits[:, 1:][np.arange(n_steps + 1) < word_counts[:, None]]
    header = struct.pack(
        _HEADER, _MAGIC, len(ids), alphabet_size, zlib.crc32(ids.astype(ID_TYPE))
    )
    body = header + word_counts.astype("<u2").tobytes() + words.astype("<u4").tobytes()
    return struct.pack("<I", zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode ``encode_block`` output to token ids; raise ``CorruptBlockError`` if it is corrupt."""
    body = block[4:]
    if block[:4] != struct.pack("<I", zlib.crc32(body)) or not body.startswith(_MAGIC):
        raise CorruptBlockError("The block's bytes do not match their checksum.")
    _, n_ids, alphabet_size, checksum = struct.unpack_from(_HEADER, body)
    n_lanes, n_steps = _lane_shape(n_ids)
    word_counts = np.frombuffer(body, "<u2", n_lanes, struct.calcsize(_HEADER))
    words = np.frombuffer(
        body, "<u4", offset=struct.calcsize(_HEADER) + word_counts.nbytes
    )
    digits = np.zeros((n_lanes, n_steps + 2), np.uint32)
    digits[np.arange(n_steps + 2) < word_counts[:, None]] = words
    flat_digits = digits.reshape(-1)
    read_pos = np.arange(n_lanes) * (n_steps + 2) + 1

    model = ContextMixer(alphabet_size, n_lanes, n_steps)
    code = digits[:, 0].astype(np.uint64) << 32 | digits[:, 1]
    range_size = np.full(n_lanes, _WORD**2 - 1, np.uint64)
    for _ in range(n_steps):
        scale = range_size >> TOTAL_BITS
        cum_freq, freq = model.decode((code // scale).astype(np.int32))
        code -= scale * cum_freq.astype(np.uint64)
        range_size = scale * freq.astype(np.uint64)
        renorm_lanes = np.flatnonzero(range_size < _WORD)
        read_pos[renorm_lanes] += 1
        code[renorm_lanes] = (
            code[renorm_lanes] << 32 | flat_digits[read_pos[renorm_lanes]]
        )
        range_size[renorm_lanes] <<= 32
    ids = model.history.T.reshape(-1)[:n_ids].astype(ID_TYPE)
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum.")
    return ids
