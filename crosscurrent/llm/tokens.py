"""Tokenize text with a ``tokenizers`` file, caching the token ids of each distinct word."""

from __future__ import annotations

import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from crosscurrent.llm.batches import (
    binary_array,
    lengths_to_offsets,
    text_bytes,
    text_slices,
)

ID_TYPE = np.dtype("<u4")
ENCODING_SLICE_BYTES = 6 << 20

_SLICE_BYTES = 3 << 20
_CACHED_BYTES = 20 << 20
_ID_LISTS = pa.large_list(pa.uint32())
_LATIN_LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", "".join(map(chr, range(256)))))
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")
_PROBE_TEXT = (
    "It's one of the  Tests,\n\n of 12 cafés!\tin NewYork, ÉTÉ*** a.b.\nThe end "
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class TextEncoder:
    """Encodes texts without adding special tokens, then appends ``end_id`` to each.

    The tokenizer file is read on the driver, so executors do not need it. If word-level and
    full-text encoding agree on a probe text, all texts are encoded word by word through a
    size-bounded cache; otherwise they are encoded whole. Both paths produce the same ids.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _ID_LISTS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        encoded_slices = [
            self._encode_slice(texts[rows]) for rows in text_slices(texts, _SLICE_BYTES)
        ]
        ids, lengths = map(np.concatenate, zip(*encoded_slices))
        return ids.astype(ID_TYPE, copy=False), lengths_to_offsets(lengths)

    @cached_property
    def works_by_word(self) -> bool:
        if self._tokenizer.pre_tokenizer is None:
            return False
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        sample = _PROBE_TEXT + " ".join(added_tokens)
        data, offsets = text_bytes(pa.array([sample]))
        ids_by_word = self._encode_words(
            binary_array(data, _find_word_boundaries(data, offsets))
        )
        return ids_by_word.values.tolist() == self._encode_whole(sample)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table that normalizes and pre-tokenizes a leading space and Latin letters."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> str:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return "".join(
                part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )

        space_prefix = preprocess(" a").removesuffix(preprocess("a"))
        return str.maketrans(
            {" ": space_prefix}
            | {letter: preprocess(letter) for letter in _LATIN_LETTERS}
        )

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.works_by_word:
            data, text_offsets = text_bytes(texts)
            word_offsets = _find_word_boundaries(data, text_offsets)
            id_lists = self._encode_cached(binary_array(data, word_offsets))
            id_offsets = id_lists.offsets.to_numpy()[
                np.searchsorted(word_offsets, text_offsets)
            ]
        else:
            id_lists = pa.array(map(self._encode_whole, texts.tolist()), _ID_LISTS)
            id_offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), id_offsets[1:], self._end_id)
        return ids, np.diff(id_offsets) + 1

    def _encode_cached(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        # Build the hash table on the slice's words (the smaller side) and probe it with the cache.
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        # Frequent words appear early, so a full cache skips new entries instead of evicting.
        if self._words.nbytes + new_words.nbytes <= _CACHED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices).take(encoded.indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word, calling the tokenizer model directly on letter-only words for speed."""
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        ids, offsets = [], [0]
        for word in words.cast(pa.large_string()).to_numpy(zero_copy_only=False):
            if _PLAIN_WORD.fullmatch(word):
                ids += [
                    token.id for token in tokenize(word.translate(translation_table))
                ]
            else:
                ids += self._encode_whole(word)
            offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(offsets, np.array(ids, np.uint32))

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all text boundaries and unambiguous word boundaries.

    A word boundary lies between a Latin letter and a punctuation mark, or before a space or line
    feed that follows printable ASCII or a two-byte character at or above U+00C0.
    """

    def byte_mask(values: bytes) -> np.ndarray:
        return np.frombuffer(
            data.tobytes().translate(bytes(b in values for b in range(256))), bool
        )

    is_letter = byte_mask(_LATIN_LETTERS[:52].encode())
    is_printable = byte_mask(bytes(range(0x21, 0x7F)))
    is_letter = is_letter | (np.roll(data, 1) == 0xC3) & ~byte_mask("×÷".encode())
    is_printable = is_printable | np.roll(byte_mask(bytes(range(0xC3, 0xE0))), 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_printable[:-1] & byte_mask(b" \n")[1:]
        | is_letter[:-1] & byte_mask(b'.,;:!?")#$%&*')[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
