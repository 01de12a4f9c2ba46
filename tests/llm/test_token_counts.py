"""Test incremental token counts against a full re-encoding of each revision."""

import random

import pytest

from roadflow.llm.encoding import tokenizer_path
from roadflow.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from roadflow.llm.token_counts import (
    EDITS_TYPE,
    apply_edits,
    count_tokens,
    join_edit_log,
    build_regex_edits,
)
from tests.llm.samples import (
    corpus,
    make_edge_case_rows,
    reference_token_ids,
    random_text,
    table,
)

REVISIONS_SCHEMA = f"doc_id long, text string, tree binary, edits {EDITS_TYPE}"
TEXT_FRAGMENTS = [
    "the",
    " the",
    " in",
    "ing",
    "'",
    "s",
    " ",
    "\n",
    ".",
    ".\n",
    ",",
    "42",
    "é",
    "漢",
    "🙂",
]


def random_fragment_text(rng: random.Random, num_fragments: int) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=num_fragments))


def random_edits(rng: random.Random, text: str) -> tuple[list[tuple], str]:
    """Return random non-overlapping edits and the text after applying them."""
    starts = sorted(
        rng.sample(range(len(text) + 1), min(len(text) + 1, rng.randrange(6)))
    )
    edits = [
        (
            start,
            min(rng.choice([0, 1, 3, 300]), limit - start),
            random_fragment_text(rng, rng.choice([0, 1, 2, 150])),
        )
        for start, limit in zip(starts, [*starts[1:], len(text)])
    ]
    for start, length, replacement in reversed(edits):
        text = text[:start] + replacement + text[start + length :]
    return rng.sample(edits, len(edits)), text


def run_apply_edits(
    spark, rows: list[tuple], vocabulary: str = BYTE_VOCABULARY
) -> list:
    return sorted(
        apply_edits(
            table(spark, rows, REVISIONS_SCHEMA), tokenizer_path(vocabulary)
        ).collect()
    )


@pytest.mark.parametrize("vocabulary", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_counts_stay_exact_over_many_revisions(spark, vocabulary):
    rng = random.Random(6)
    documents = corpus(
        spark,
        [
            (n, random_fragment_text(rng, rng.choice([0, 3, 60, 400])))
            for n in range(200)
        ],
    )
    state = sorted(count_tokens(documents, tokenizer_path(vocabulary)).collect())
    for _ in range(6):
        edits, texts = zip(*[random_edits(rng, row.text) for row in state])
        previous_counts = [row.n_tokens for row in state]
        rows = [
            (row.doc_id, row.text, row.tree, doc_edits)
            for row, doc_edits in zip(state, edits)
        ]
        state = run_apply_edits(spark, rows, vocabulary)
        assert tuple(row.text for row in state) == texts
        assert [row.n_tokens_before for row in state] == previous_counts
        assert [row.n_tokens for row in state] == list(
            map(len, reference_token_ids(vocabulary, texts))
        )


def test_small_edit_to_long_text_reencodes_few_characters(spark):
    (row,) = run_apply_edits(
        spark,
        [(1, random_text(random.Random(7), 50_000), None, [(123_456, 3, "new words")])],
    )
    assert row.n_chars_encoded < 300
    assert row.n_tokens == len(reference_token_ids(BYTE_VOCABULARY, [row.text])[0])


def test_edit_log_updates_only_matching_documents(spark):
    vocabulary = tokenizer_path(BYTE_VOCABULARY)
    counts_df = count_tokens(
        corpus(spark, [(1, "one two three"), (2, "left alone")]), vocabulary
    )
    rows = [
        (1, 8, 5, "and a half"),
        *[(1, 0, 0, "only ")] * 2,
        (9, 0, 1, "x"),
        (None, 0, 1, "x"),
    ]
    edit_log_df = table(
        spark, rows, "doc_id long, start long, length long, replacement string"
    )
    (row,) = apply_edits(join_edit_log(counts_df, edit_log_df), vocabulary).collect()
    assert (row.text, row.n_tokens_before, row.n_tokens) == (
        "only one two and a half",
        3,
        6,
    )


def test_handles_null_out_of_range_and_overlapping_edits(spark):
    cases = [
        ("abc", None, "abc"),
        ("abc", [None, (None, 1, "x")], "abc"),
        ("abc", [(1, None, "x"), (1, 0, "y"), (2, 1, None)], "axyb"),
        ("abc", [(-5, 6, "x"), (99, 9, "y")], "xbcy"),
        ("abcdef", [(1, 3, "x"), (2, 3, "y"), (5, -2, "z")], "axyzf"),
        (None, [(0, 0, "new")], "new"),
        (None, [], None),
    ]
    (stale_row,) = run_apply_edits(spark, [(0, "a text of another length", None, None)])
    result = run_apply_edits(
        spark,
        [(n, text, stale_row.tree, edits) for n, (text, edits, _) in enumerate(cases)],
    )
    texts = [expected for _, _, expected in cases]
    assert [row.text for row in result] == texts
    assert [row.n_tokens for row in result] == list(
        map(len, reference_token_ids(BYTE_VOCABULARY, texts))
    )


def test_counts_tokens_in_edge_case_rows_after_regex_edits(spark):
    vocabulary = tokenizer_path(BYTE_VOCABULARY)
    edits = build_regex_edits(
        corpus(spark, make_edge_case_rows()), {"(s)ame|(?<=w4)2": r"<\1>"}
    )
    result = apply_edits(edits, vocabulary, tree=None).collect()
    texts = [
        text and text.replace("same", "<s>").replace("w42", "w4<>")
        for _, text in make_edge_case_rows()
    ]
    assert [row.text for row in result] == texts
    assert [row.n_tokens for row in result] == list(
        map(len, reference_token_ids(BYTE_VOCABULARY, texts))
    )
    assert count_tokens(corpus(spark, []), vocabulary).collect() == []
