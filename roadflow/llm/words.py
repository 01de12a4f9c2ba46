"""Split a batch of texts into dictionary-encoded words."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from roadflow.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    byte_mask,
    to_utf8_buffer,
)

# Separator sets. Non-ASCII characters are always treated as part of a word.
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())

_LOWER_CASE_TABLE = bytes(range(256)).lower()


class TokenizedTexts(NamedTuple):
    """Text `i` consists of the words `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, stable across batches."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts on separator bytes and lowercase ASCII letters. A null text has no words."""
    data, text_bounds = to_utf8_buffer(texts)
    is_word_byte = ~byte_mask(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    word_bytes = np.frombuffer(
        data.tobytes().translate(_LOWER_CASE_TABLE, separators), np.uint8
    )
    words = to_binary_array(
        word_bytes, lengths_to_bounds(ends - starts + 1)
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, text_bounds)
    )
