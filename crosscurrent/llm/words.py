"""Vectorized word splitting for batches of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from crosscurrent.llm.batches import binary_array, lengths_to_offsets, text_bytes

_SEED = 42
_LOWER_CASE = bytes(range(256)).lower()
_SHORT_WORD_BYTES = 32
_BYTE_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([code]))) for code in range(256))


# Lookup tables of the bytes allowed in a word. Both include all non-ASCII characters.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are byte offsets from the beginning of the first text.
    """

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def codes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each full word.

        Hashing is vectorized in eight-byte chunks; only the few long words are hashed individually.
        """
        data, offsets = text_bytes(self.values)
        byte_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
        lengths = np.diff(offsets)
        word_hashes = mix_hash64(lengths)
        pending = slice(None)
        for chunk_start in range(0, _SHORT_WORD_BYTES, 8):
            masks = _BYTE_PREFIX_MASKS.take(lengths[pending] - chunk_start, mode="clip")
            chunks = byte_windows[offsets[:-1][pending] + chunk_start] & masks
            word_hashes[pending] = mix_hash64(mix_hash64(word_hashes[pending] + chunks))
            pending = np.flatnonzero(lengths > chunk_start + 8)
        word_hashes[pending] = hashes(self.values.take(pending))
        return word_hashes


def split_words(texts: pa.Array, word_bytes: bytes) -> Words:
    """Split each text into maximal runs of ``word_bytes``, lowercasing ASCII letters."""
    data, offsets = text_bytes(texts)
    lowercased = data.tobytes().translate(_LOWER_CASE)
    in_word = np.frombuffer(lowercased.translate(word_bytes), bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    separators = bytes(code for code in range(256) if not word_bytes[code])
    word_data = np.frombuffer(lowercased.translate(None, separators), np.uint8)
    values = binary_array(word_data, lengths_to_offsets(ends - starts))
    return Words(values, np.searchsorted(starts, offsets), starts, ends)


def hashes(values: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte string, using Spark's ``xxhash64`` seed."""
    digests = map(xxh64_intdigest, values.to_numpy(zero_copy_only=False), repeat(_SEED))
    return np.fromiter(digests, np.uint64, len(values))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer that spreads 64-bit integers evenly over the unsigned range."""
    mixed = values.astype(np.uint64)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed
