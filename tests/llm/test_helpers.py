"""Tests for the operators' shared helpers: ID deduplication, word splitting and token encoding."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from roadflow.llm.corpus import deduplicate_by_key
from roadflow.llm.encoding import Encoder, load_encoder, tokenizer_path
from roadflow.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from roadflow.llm.tasks import slice_by_weight
from roadflow.llm.words import NOT_ALPHANUMERIC, split_words
from tests.llm.samples import (
    deduplicate_by_id,
    corpus,
    make_edge_case_rows,
    extract_words,
)

TEXT_FRAGMENTS = [
    "The",
    "a",
    "'s",
    "'",
    " ",
    " ",
    "\n",
    "\r\n",
    "\t",
    ".",
    ",",
    "!",
    "12",
    "é",
    "é",
]
TEXT_FRAGMENTS += [
    "Σ",
    "漢",
    "🙂",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\0",
    "<|endoftext|>",
    "<",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
    max_size=6,
)


def encode_texts(encoder: Encoder, texts: list) -> list[list[int]]:
    encoded = encoder.encode(pa.array(texts, pa.string()))
    return [
        ids.tolist() for ids in np.split(encoded.ids, encoded.text_bounds()[1:])[:-1]
    ]


@pytest.mark.parametrize("vocabulary", [BYTE_VOCABULARY, WORD_VOCABULARY])
@settings(max_examples=400, deadline=None)
@given(TEXTS_STRATEGY)
def test_fragment_encoding_matches_full_text_encoding(vocabulary, texts):
    encoder = load_encoder(tokenizer_path(vocabulary))
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert encoder.cuts_texts
    assert encode_texts(encoder, texts) == expected


def test_falls_back_to_full_text_encoding_when_splitting_is_unsafe(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    encoder = Encoder(str(tmp_path / "spaced.json"))
    text = "One, two.\nThree"
    assert not encoder.cuts_texts
    assert encode_texts(encoder, [text]) == [tokenizer.encode(text).ids]


def test_trailing_spaces_are_not_split_by_next_text(tmp_path):
    # A synthetic vocabulary with a token for two spaces.
    tokenizer = Tokenizer(models.BPE({"a": 0, "Ġ": 1, "ĠĠ": 2}, [("Ġ", "Ġ")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "spaces.json"))
    encoder = Encoder(str(tmp_path / "spaces.json"))
    assert encoder.cuts_texts
    assert encode_texts(encoder, ["a  ", "a"]) == [[0, 2], [0]]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("roadflow.llm.encoding._CACHE_BYTES", 1000)
    encoder = Encoder(tokenizer_path(BYTE_VOCABULARY))
    for start in range(0, 200, 25):
        text = " ".join(f"word{i}" for i in range(start, start + 50))
        assert encode_texts(encoder, [text]) == [encoder.tokenizer.encode(text).ids]


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_split_words_matches_regex_reference(texts):
    words = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], NOT_ALPHANUMERIC
    )
    flat_words = [
        word.decode() for word in words.vocabulary.take(words.codes).to_pylist()
    ]
    actual = [
        flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [
        extract_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+") for text in texts
    ]


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_items_within_weight_limit(weights):
    chunks = [
        weights[chunk_slice]
        for chunk_slice in slice_by_weight(np.array(weights, int), 10)
    ]
    assert sum(chunks, []) == weights
    assert all(chunk and sum(chunk[1:]) <= 10 for chunk in chunks)


def test_deduplicate_keeps_max_text_per_id(spark):
    deduped_rows = deduplicate_by_key(
        corpus(spark, make_edge_case_rows()), "doc_id", "text"
    ).collect()
    assert sorted((doc_id, text or "") for doc_id, text in deduped_rows) == list(
        deduplicate_by_id(make_edge_case_rows()).items()
    )
