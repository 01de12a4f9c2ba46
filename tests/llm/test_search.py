"""Test top-k vector search against brute force."""

import math
import random

import pytest

from roadflow.llm.search import quantise, top_k
from tests.llm.samples import table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
SPARSE_VECTORS_SCHEMA = "vec_id long, terms array<int>, weights array<long>"


def brute_force_top_k(
    vectors: dict[int, dict[int, int]], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = [
            (
                -sum(
                    weight * candidate.get(term, 0)
                    for term, weight in vectors[query_id].items()
                ),
                vec_id,
            )
            for vec_id, candidate in vectors.items()
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        rows += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked]
    return sorted(rows)


@pytest.mark.parametrize(
    "terms, held, largest",
    [(8, 8, 2), (400, 5, 9), (6, 6, 10**8)],
    ids=["ties", "sparse", "huge"],
)
def test_top_k_across_many_tiles_matches_brute_force(spark, terms, held, largest):
    rng = random.Random(1)
    vectors = {
        vec_id: {
            term: rng.randint(-largest, largest)
            for term in rng.sample(range(terms), held)
        }
        for vec_id in range(-100, 200)
    }
    vectors |= dict.fromkeys(range(200, 350), vectors[0])
    vectors_df = table(
        spark,
        [(i, [*v], [*v.values()]) for i, v in vectors.items()],
        SPARSE_VECTORS_SCHEMA,
    )
    result = top_k(
        vectors_df.filter("vec_id % 5 = 0"),
        vectors_df,
        4,
        skip_own_id=True,
        postings_per_block=500,
    )
    assert sorted(result.collect()) == brute_force_top_k(
        vectors, [i for i in vectors if i % 5 == 0], 4
    )


def test_invalid_vectors_are_dropped_and_short_vectors_are_zero_padded(spark):
    valid_rows = [
        (0, [0.5, -0.001]),
        (1, [0.25]),
        (2, []),
        (3, [1.0, 1.0, 1.0]),
        (3, [0.0]),
        (3, None),
    ]
    invalid_embeddings = [None, [None, 1.0], [math.nan], [math.inf], [-math.inf]]
    rows = [*valid_rows, *enumerate(invalid_embeddings, 50), (None, [1.0])]
    vectors_df = quantise(table(spark, rows, EMBEDDINGS_SCHEMA))
    result = top_k(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, 5, skip_own_id=True
    )
    assert sorted(result.collect()) == [
        (0, 1, 3, 128 * 256 - 256),
        (0, 2, 1, 128 * 64),
        (0, 3, 2, 0),
    ]


def test_large_scores_are_exact_and_saturate_on_overflow(spark):
    rows = [
        (0, [2.0**40, 1.0]),
        (1, [1.0, 1 / 256]),
        (2, [3e38, 0.0]),
        (3, [-(2.0**40), 0.0]),
    ]
    vectors_df = quantise(table(spark, rows, EMBEDDINGS_SCHEMA))
    result = sorted(
        top_k(
            vectors_df.filter("vec_id = 0"), vectors_df, 5, skip_own_id=True
        ).collect()
    )
    assert [row[2:] for row in result] == [
        (2, 2**63 - 1),
        (1, 2**56 + 256),
        (3, -(2**63)),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = table(spark, [(1, [0], [3])], SPARSE_VECTORS_SCHEMA)
    empty_df = table(spark, [], SPARSE_VECTORS_SCHEMA)
    assert (
        top_k(vectors_df, empty_df, 3).collect()
        == top_k(empty_df, vectors_df, 3).collect()
        == []
    )
    assert top_k(vectors_df, vectors_df, 3).collect() == [(1, 1, 1, 9)]
