"""Test that distinct words get distinct codes, independent of their position in the text."""

from __future__ import annotations

from itertools import product

import pyarrow as pa

from crosscurrent.llm.words import NON_SPACE, split_words


def codes(*texts: str) -> list[int]:
    return split_words(pa.array(texts, pa.string()), NON_SPACE).codes().tolist()


def test_codes_depend_on_every_byte_and_ignore_adjacent_words():
    single_byte_variants = {
        "a" * left + "b" + "a" * right for left, right in product(range(40), repeat=2)
    }
    padded = {"a" + "\0" * n_zeros for n_zeros in range(40)}
    combinations = set(map("".join, product("aqé", repeat=11)))
    words = sorted(single_byte_variants | padded | combinations)
    word_codes = codes(" ".join(words))
    assert len(set(word_codes)) == len(words)
    assert codes(*reversed(words)) == word_codes[::-1]


def test_only_ascii_is_lowercased_and_blank_texts_have_no_codes():
    assert codes("Word") == codes("word") and codes("É") != codes("é")
    assert codes() == codes("", " \n") == []
