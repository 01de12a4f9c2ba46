"""Test the Jaccard join against brute force, and the bounds that guarantee exact results."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.llm.arrays import lengths_to_bounds
from roadflow.llm.jaccard import JaccardJoin, drop_near_duplicates
from roadflow.llm.parity_sketch import (
    ShingleSets,
    build_band_sketches,
    build_bit_sketches,
)
from roadflow.llm.sketch_buckets import bucket_members, profile_sets
from tests.llm.samples import (
    deduplicate_by_id,
    corpus,
    make_edge_case_rows,
    random_text,
    extract_words,
)


def make_shingles(text: str, width: int) -> frozenset:
    words = extract_words(text, r"[^\x20\x09-\x0D]+")
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_clusters(
    rows: list[tuple], width: int, percent: int
) -> tuple[list, list]:
    """Return the expected cluster assignments and similar pairs.

    Pairs include only the first document of each distinct shingle set.
    """
    sets = {
        doc_id: make_shingles(text, width)
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    first_ids = {
        shingles: doc_id for doc_id, shingles in reversed(sets.items())
    }.values()
    component_ids, pairs = {doc_id: doc_id for doc_id in sets}, []
    for a, b in combinations(sets, 2):
        intersection_size = len(sets[a] & sets[b])
        union_size = len(sets[a]) + len(sets[b]) - intersection_size
        if intersection_size and 100 * intersection_size >= percent * union_size:
            pairs += [(a, b, intersection_size, union_size)] * (
                a in first_ids and b in first_ids
            )
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                i: low if group == high else group for i, group in component_ids.items()
            }
    return [(i, len(sets[i]), component_ids[i]) for i in sets], pairs


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_text(rng, rng.randrange(2)).split()
    return " ".join(words)


def make_near_duplicate_rows(seed: int) -> list[tuple]:
    """Generate variants, edit chains and prefixes of varied length, many near the threshold."""
    rng, texts = random.Random(seed), []
    for length in (3, 6, 12, 40, 150, 170, 330, 700):
        base = latest = random_text(rng, length)
        texts += [
            base,
            base.upper(),
            *(" ".join(base.split()[: length * n // 20]) for n in range(12, 20)),
        ]
        for _ in range(12):
            latest = mutate_text(rng, latest, 1 + length // 45)
            texts += [latest, mutate_text(rng, base, rng.randrange(2 + length // 20))]
    boilerplate = random_text(rng, 100)
    texts += [
        f"{boilerplate} {random_text(rng, rng.randrange(5, 25))}" for _ in range(120)
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "width, percent, tile_bytes", [(5, 80, 20_000), (2, 55, 1 << 20)]
)
def test_groups_and_pairs_match_brute_force(
    spark, monkeypatch, width, percent, tile_bytes
):
    monkeypatch.setattr("roadflow.llm.sketch_buckets.CELLS_PER_SHARD", 3000)
    rows = make_near_duplicate_rows(seed=width)
    join = JaccardJoin(corpus(spark, rows), width, percent, tile_bytes)
    expected_groups, expected_pairs = brute_force_clusters(rows, width, percent)
    assert sorted(join.groups().collect()) == expected_groups
    assert sorted(join.pairs().collect()) == expected_pairs


def test_threshold_is_inclusive_and_empty_texts_never_match(spark):
    def make_text(prefix: str, shingle_count: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(shingle_count + 4))

    texts = [
        make_text("a", 200),
        make_text("a", 160),
        make_text("b", 200),
        make_text("b", 159),
        "",
        "",
        None,
    ]
    documents = corpus(spark, list(enumerate(texts)))
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 3, 4, 5, 6]


def test_bucketing_prunes_most_documents_that_share_only_boilerplate(spark):
    rng = random.Random(4)
    boilerplate = random_text(rng, 80)
    documents = corpus(
        spark, [(n, f"{boilerplate} {random_text(rng, 80)}") for n in range(300)]
    )
    documents = documents.select("doc_id", "text")
    members_df = bucket_members(documents, profile_sets(documents, 5, 80), 5, 80)
    assert members_df.select("doc_id").distinct().count() <= 6


def test_leader_pass_links_all_variants_to_original(spark):
    # Each variant is similar to the original (the last document) but to almost no other variant.
    rng = random.Random(5)
    original = random_text(rng, 300).split()
    deletions = [set(rng.sample(range(300), 6)) for _ in range(1500)]
    texts = [
        " ".join(w for pos, w in enumerate(original) if pos not in deleted)
        for deleted in [*deletions, ()]
    ]
    join = JaccardJoin(corpus(spark, list(enumerate(texts))), tile_bytes=200_000)
    assert join._try_leaders().count() == len(deletions)


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin(corpus(spark, [])).groups().collect() == []


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 900),
    st.floats(0, 1),
    st.sampled_from([0, 4, 40]),
    st.integers(0, 1000),
)
def test_sets_at_threshold_share_enough_keys_in_some_band(
    num_shared, split_ratio, shift_bits, seed
):
    # Right-shifting concentrates the hashes in a few cells, simulating a skewed hash distribution.
    num_different = num_shared // 4
    hashes = np.random.default_rng(seed).integers(
        2**64, size=num_shared + num_different, dtype=np.uint64
    )
    num_left_only = round(num_different * split_ratio)
    hashes = hashes >> shift_bits
    pair = [
        np.sort(hashes[: num_left_only + num_shared]),
        np.sort(hashes[num_left_only:]),
    ]
    sets = ShingleSets(
        np.concatenate(pair), lengths_to_bounds([len(hash_set) for hash_set in pair])
    )
    assert (
        np.bitwise_count(np.bitwise_xor(*build_bit_sketches(sets, 256))).sum()
        <= num_different
    )
    assert any(
        np.isin(*np.split(band.keys, band.cells[:1])).sum() >= max(1, *band.overlaps)
        for band in build_band_sketches(sets, 80)
        if len(band.numbers) == 2
    )
