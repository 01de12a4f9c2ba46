"""Tests for phrase and proximity search against a brute-force reference."""

import random

import pytest

from roadflow.llm.decontamination import (
    compute_contamination,
    drop_contaminated,
    index_corpus,
)
from roadflow.llm.phrase_index import PhraseIndex
from roadflow.llm.tasks import map_groups
from tests.llm.samples import (
    deduplicate_by_id,
    corpus,
    make_edge_case_rows,
    random_text,
    table,
    extract_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id long, text string"
TEN_WORDS = "one two three four five six seven eight nine ten"


def find_covered_positions(
    doc_words: list[str], item_words: list[str], window: int, slop: int
) -> set[int]:
    phrase_len = min(window, len(item_words))
    positions = set()
    for offset in range(len(item_words) - phrase_len + 1 if item_words else 0):
        phrase = item_words[offset : offset + phrase_len]
        for start in (pos for pos, word in enumerate(doc_words) if word == phrase[0]):
            num_matched = 0
            for pos, word in enumerate(
                doc_words[start : start + phrase_len + slop], start
            ):
                num_matched += word == phrase[num_matched]
                if num_matched == phrase_len:
                    positions.update(range(start, pos + 1))
                    break
    return positions


def brute_force_report(
    rows: list[tuple], items: list[tuple], window: int, slop: int
) -> list[tuple]:
    report = []
    for doc_id, text in deduplicate_by_id(rows).items():
        words = extract_words(text, WORD_PATTERN)
        matches = [
            (
                item_id,
                find_covered_positions(
                    words, extract_words(item_text, WORD_PATTERN), window, slop
                ),
            )
            for item_id, item_text in items
        ]
        covered_positions = set().union(*[positions for _, positions in matches])
        matched_ids = sorted(
            {
                str(item_id)
                for item_id, positions in matches
                if positions and item_id is not None
            }
        )
        report.append(
            (
                doc_id,
                len(words),
                len(covered_positions),
                matched_ids,
                bool(covered_positions),
            )
        )
    return report


@pytest.mark.parametrize("window, slop", [(5, 0), (5, 2), (1, 0)])
def test_matches_brute_force_on_small_vocabulary(spark, window, slop):
    rng = random.Random(3)
    rows = [(doc_id, random_text(rng, rng.randrange(60), 5)) for doc_id in range(150)]
    rows += [*make_edge_case_rows(), (900, "w1 " * 3000)]
    items = [
        (item_id, random_text(rng, rng.randrange(3, 12), 5)) for item_id in range(5, 20)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "w1 " * 30),
        (22, "W1 " * 7),
        (None, "same row"),
    ]
    items += [(23, "ΣΊΣΥΦΟΣ"), (24, "σίσυφος"), items[0]]
    report_df = compute_contamination(
        index_corpus(corpus(spark, rows)),
        table(spark, items, ITEMS_SCHEMA),
        window,
        slop,
    )
    assert sorted(report_df.collect()) == brute_force_report(rows, items, window, slop)


def test_match_requires_ten_words_within_one_document(spark):
    rows = [
        (1, f"So: {TEN_WORDS.upper().replace(' ', ', ')}!"),
        (2, TEN_WORDS[:-4]),
        (3, "ten eleven"),
    ]
    documents_df = corpus(spark, rows).coalesce(1)
    clean_df = drop_contaminated(
        documents_df, table(spark, [(7, f"zero {TEN_WORDS} eleven")], ITEMS_SCHEMA)
    )
    assert clean_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3]


def test_persisted_index_searches_items_in_blocks(spark, tmp_path):
    PhraseIndex.build(
        corpus(spark, [(1, f"{TEN_WORDS} and {TEN_WORDS}"), (2, "one x two")]),
        f"{tmp_path}/index",
    )
    items_df = table(
        spark,
        [(1, "one two"), (2, "eight nine ten and one"), (3, "two one")],
        ITEMS_SCHEMA,
    )
    matches_df = PhraseIndex(spark, f"{tmp_path}/index").search(
        items_df, 3, slop=1, block_bytes=100
    )
    first_doc_matches = [
        (1, "1", 0, 2),
        (1, "1", 11, 13),
        (1, "2", 7, 12),
        (1, "2", 18, 21),
    ]
    assert sorted(matches_df.collect()) == [*first_doc_matches, (2, "1", 0, 3)]


@pytest.mark.parametrize(
    "split_bytes, most_shuffled", [(1500, 1), (30_000, 0.5), (1 << 27, 0)]
)
def test_shuffles_only_segments_at_split_boundaries(
    spark, monkeypatch, split_bytes, most_shuffled
):
    session, shuffled_counts = spark.newSession(), []
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    session.conf.set("parquet.block.size", 1)
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 4)

    def counting_map_groups(df, *args):
        shuffled_counts.append(df.select("segment").distinct().count())
        return map_groups(df, *args)

    monkeypatch.setattr("roadflow.llm.phrase_index.map_groups", counting_map_groups)
    rng, num_segments = random.Random(4), 20
    rows = [(doc_id, random_text(rng, 50, 400)) for doc_id in range(10 * num_segments)]
    items = [(doc_id, " ".join(text.split()[20:32])) for doc_id, text in rows[::5]]
    index = index_corpus(corpus(session, rows).repartition(1))
    report_df = compute_contamination(index, table(session, items, ITEMS_SCHEMA))
    assert sorted(report_df.collect()) == brute_force_report(rows, items, 10, 0)
    assert bool(most_shuffled) <= sum(shuffled_counts) <= most_shuffled * num_segments


def test_repeated_phrase_is_searched_once_in_repetitive_text(spark):
    index = index_corpus(corpus(spark, [(1, "0 " * 500_000)]))
    report_df = compute_contamination(
        index, table(spark, [(7, "0 " * 5000)], ITEMS_SCHEMA)
    )
    assert report_df.collect() == [(1, 500_000, 500_000, ["7"], True)]


def test_handles_empty_tables_and_corpora_without_words(spark):
    items_df = table(spark, [(1, TEN_WORDS)], ITEMS_SCHEMA)
    empty_items_df = table(spark, [], ITEMS_SCHEMA)
    assert (
        compute_contamination(index_corpus(corpus(spark, [])), items_df).collect() == []
    )
    null_text_index = index_corpus(corpus(spark, [(1, None)]))
    assert compute_contamination(null_text_index, items_df).collect() == [
        (1, 0, 0, [], False)
    ]
    index = index_corpus(corpus(spark, [(1, TEN_WORDS)]))
    assert compute_contamination(index, empty_items_df).collect() == [
        (1, 10, 0, [], False)
    ]
