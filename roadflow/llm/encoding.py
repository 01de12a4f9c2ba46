"""Cached tokenization with a `tokenizers` vocabulary, encoding each distinct pre-token only once.

A tokenizer never merges across pre-token boundaries. Texts are therefore split into fragments at
guaranteed boundaries, and only fragments missing from the worker's cache are passed to the library.
The token ids are identical to those from encoding each full text, at a fraction of the cost.
"""

import os
import string
from functools import lru_cache
from itertools import pairwise, product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from roadflow.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    byte_mask,
    to_utf8_buffer,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Whether a position is a split point depends only on this many characters on either side of it.
SPLIT_CONTEXT = 2

_CACHE_BYTES = 48 << 20
_ENCODE_BATCH_SIZE = 10_000
_FRAGMENTS_PER_TEXT = 64
_LETTERS = string.ascii_letters.encode()
_CLOSING_PUNCTUATION = b".,;:!?\n"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PROBE_PARTS = ("The", "end", "é", "7", "'s", " ", "  ", "\n", ".", ",", "!?", ":", ";")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class EncodedBatch(NamedTuple):
    """Token ids for a batch of texts, with the offsets of their source fragments."""

    ids: np.ndarray
    id_bounds: np.ndarray
    byte_bounds: np.ndarray
    first_fragments: np.ndarray

    def text_bounds(self) -> np.ndarray:
        """Return the offsets of each text in `ids`."""
        return self.id_bounds[self.first_fragments]

    def ended_with(self, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids with `eos_id` appended to each text, and the updated offsets."""
        bounds = self.text_bounds()
        return np.insert(self.ids, bounds[1:], eos_id), bounds + np.arange(len(bounds))


class Encoder:
    """Cached equivalent of `Tokenizer.encode(text, add_special_tokens=False)`.

    Nulls are treated as empty strings. If a check on edge-case inputs shows that the tokenizer's
    pre-tokens span the split points, the encoder falls back to encoding full texts.
    """

    def __init__(self, path: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.largest_id = max(self.tokenizer.get_vocab().values())
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        unsafe_bytes = _UNICODE_SPACE_LEAD_BYTES + bytes(
            token.encode()[0] for token in added_tokens
        )
        self._openers = bytes(
            code for code in range(33, 256) if code not in unsafe_bytes
        )
        empty = pa.array([], pa.large_binary())
        self._known = pa.record_batch({"fragment": empty, "ids": empty})
        probe_texts = [*map("".join, product(_PROBE_PARTS, repeat=3))]
        probe_texts += [f"a  {token} a" for token in added_tokens]
        expected = self.tokenizer.encode_batch_fast(
            probe_texts, add_special_tokens=False
        )
        self.cuts_texts = True
        if self.encode(pa.array(probe_texts)).ids.tolist() != [
            n for enc in expected for n in enc.ids
        ]:
            self.cuts_texts, self._known = False, self._known[:0]

    def _cuts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Find split points: before a word's leading space, after a word, after a lone newline."""
        is_split = np.zeros(len(data) + 1, bool)
        if self.cuts_texts and len(data) > SPLIT_CONTEXT:
            is_letter = byte_mask(data, _LETTERS)
            is_newline = data == ord("\n")
            is_split[:-2] = (data[:-1] == ord(" ")) & byte_mask(data[1:], self._openers)
            is_split[1:-1] |= is_letter[:-1] & byte_mask(data[1:], _CLOSING_PUNCTUATION)
            is_split[2:-1] |= (data[:-2] == ord(".")) & is_newline[1:-1] & is_letter[2:]
        # A text's trailing space must not be treated as the leading space of the next text.
        is_split[text_bounds - 1] = False
        is_split[text_bounds] = True
        return np.flatnonzero(is_split)

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of each fragment.

        The library's overhead per text is about the cost of one more word. Fragments that start at
        a safe split point are therefore concatenated, and tokens are mapped back by their offsets.
        """
        data, bounds = to_utf8_buffer(fragments)
        first_bytes = data[bounds[:-1]]
        second_bytes = data[np.minimum(bounds[:-1] + 1, bounds[1:] - 1)]
        can_append = (
            (first_bytes == ord(" "))
            & byte_mask(second_bytes, self._openers)
            & self.cuts_texts
        )
        can_append[::_FRAGMENTS_PER_TEXT] = False
        chunk_starts = np.flatnonzero(~can_append).tolist()
        texts = [
            raw.decode(errors="replace")
            for raw in fragments.to_numpy(zero_copy_only=False)
        ]
        ids, token_ends, token_counts = [], [], []
        for start, end in pairwise([*chunk_starts, len(texts)]):
            encoding = self.tokenizer.encode(
                "".join(texts[start:end]), add_special_tokens=False
            )
            ids += encoding.ids
            token_ends += map(itemgetter(1), encoding.offsets)
            token_counts.append(len(encoding))
        char_bounds = lengths_to_bounds([*map(len, texts)])
        token_ends = np.maximum(token_ends, 1) + np.repeat(
            char_bounds[chunk_starts], token_counts
        )
        return to_binary_array(
            np.array(ids, TOKEN_ID_DTYPE),
            np.searchsorted(token_ends, char_bounds, "right"),
        )

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """Look up the token ids of distinct fragments, tokenizing and caching any cache misses."""
        match_indices = pc.index_in(self._known["fragment"], fragments)
        cache_rows = np.full(len(fragments), -1)
        cache_rows[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )
        misses = fragments.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = len(self._known) + np.arange(len(misses))
        batches = (
            misses.slice(start, _ENCODE_BATCH_SIZE)
            for start in range(0, len(misses), _ENCODE_BATCH_SIZE)
        )
        new_entries = [
            pa.record_batch({"fragment": batch, "ids": self._tokenize(batch)})
            for batch in batches
        ]
        cache = pa.concat_batches([self._known, *new_entries])
        # Frequent fragments tend to be seen first, so evict the newest entries.
        self._known = (
            cache[: len(cache) * 3 // 4] if cache.nbytes > _CACHE_BYTES else cache
        )
        return cache["ids"].take(cache_rows)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode a batch of texts to token ids."""
        data, text_bounds = to_utf8_buffer(texts)
        split_points = self._cuts(data, text_bounds)
        fragments = to_binary_array(data, split_points).dictionary_encode()
        raw, raw_bounds = to_utf8_buffer(
            self._look_up(fragments.dictionary).take(fragments.indices)
        )
        id_bounds = raw_bounds // TOKEN_ID_DTYPE.itemsize
        return EncodedBatch(
            raw.view(TOKEN_ID_DTYPE),
            id_bounds,
            split_points,
            np.searchsorted(split_points, text_bounds),
        )


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """Return the worker's cached encoder for `path`, which must be readable by every executor."""
    return Encoder(path)
