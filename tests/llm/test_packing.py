"""Test sequence packing against naive first-fit decreasing and by round-tripping token IDs."""

import random
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from roadflow.llm.encoding import TOKEN_ID_DTYPE, tokenizer_path
from roadflow.llm.packing import assemble_sequences, first_fit_decreasing, pack
from roadflow.llm.queries import BYTE_VOCABULARY
from tests.llm.samples import (
    deduplicate_by_id,
    corpus,
    make_edge_case_rows,
    reference_token_ids,
    random_text,
)

CAPACITY = 128


def pack_documents(documents):
    return pack(
        documents,
        tokenizer_path(BYTE_VOCABULARY),
        CAPACITY,
        end_id=0,
        group_bytes=50_000,
    )


def make_variable_length_rows() -> list[tuple]:
    rng = random.Random(2)
    return [(doc_id, random_text(rng, rng.randrange(90))) for doc_id in range(600)]


@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_decreasing_matches_naive_implementation(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            n for n, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = (bin_index, bin_loads[bin_index])
        bin_loads[bin_index] += lengths[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(lengths, int), 20))))
        == expected
    )


def test_each_token_is_packed_once_and_sequences_have_no_gaps(spark):
    rows = [
        *make_variable_length_rows(),
        *make_edge_case_rows(),
        (1000, " a" * (CAPACITY - 1)),
        (1001, " a" * CAPACITY),
    ]
    texts = deduplicate_by_id(rows)
    pieces = pack_documents(corpus(spark, rows)).collect()
    expected = {
        i: [*ids, 0]
        for i, ids in zip(texts, reference_token_ids(BYTE_VOCABULARY, texts.values()))
    }
    restored = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            len(restored[piece.doc_id]),
            len(expected[piece.doc_id]),
        )
        restored[piece.doc_id] += np.frombuffer(
            piece.token_ids, TOKEN_ID_DTYPE, piece.length
        ).tolist()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert restored == expected
    assert max(sequence_lengths.values()) == CAPACITY
    assert len(pieces) == sum(-(-len(ids) // CAPACITY) for ids in expected.values())


def test_packing_is_dense_and_independent_of_row_order_and_partitioning(spark):
    pieces = sorted(
        pack_documents(corpus(spark, make_variable_length_rows())).collect()
    )
    assert pieces == sorted(
        pack_documents(
            corpus(spark, make_variable_length_rows()[::-1]).repartition(3)
        ).collect()
    )
    sequence_ids = {piece.sequence_id for piece in pieces}
    assert sum(piece.length for piece in pieces) > 0.96 * CAPACITY * len(sequence_ids)


def test_sequences_are_assembled_in_order_and_padded(spark):
    pieces = pack_documents(corpus(spark, [(1, "a"), (2, "b c d"), (3, None)]))
    (sequence,) = assemble_sequences(pieces, CAPACITY, pad_id=50256).collect()
    doc1_tokens, doc2_tokens = reference_token_ids(BYTE_VOCABULARY, ["a", "b c d"])
    ids = np.frombuffer(sequence.token_ids, TOKEN_ID_DTYPE).tolist()
    assert ids == [*doc2_tokens, 0, *doc1_tokens, 0, 0] + [50256] * (CAPACITY - 7)
    assert (sequence.n_tokens, sequence.doc_ids, sequence.offsets) == (
        7,
        [2, 1, 3],
        [0, 4, 6],
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(corpus(spark, [])).collect() == []
