"""Exact top-k inner product search with term-at-a-time score accumulation.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. For each
tile (one block and one shard), a task builds an inverted index of the shard and scatter-adds each
term's weighted postings into a dense score array per query. It selects the local top `k` with a
partial sort, and a window ranking merges the per-shard results.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.arrays import run_start_mask
from roadflow.llm.corpus import (
    explode_group_ids,
    estimate_group_count,
    deduplicate_by_key,
    hash_group_id,
)
from roadflow.llm.tasks import Columns, map_numbered_groups

POSTINGS_PER_BLOCK = 500_000

# Limit on the scores accumulated at once, chosen so the score matrix fits in the CPU cache.
_MAX_SCORE_CELLS = 1 << 17
_INT64_INFO = np.iinfo(np.int64)


def quantise(embeddings_df: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each `embedding` with `floor(scale * x)` into sparse rows (`vec_id`, `terms`, `weights`).

    Vectors that are null or contain a null or non-finite component are dropped. An empty vector is
    treated as all zeros, and weights that overflow 64 bits are clamped to the long range. Rows with
    a null id are dropped, and duplicate ids are resolved by keeping the greatest vector.
    """
    deduplicated_df = deduplicate_by_key(embeddings_df, "vec_id", "embedding")
    finite_df = deduplicated_df.filter(
        F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    )
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    dense_df = finite_df.select("vec_id", weights.alias("dense"))
    return dense_df.select(
        "vec_id",
        F.array_compact(
            F.transform("dense", lambda x, term: F.when(x != 0, term))
        ).alias("terms"),
        F.filter("dense", lambda x: x != 0).alias("weights"),
    )


def _build_posting_lists(
    batch: pa.RecordBatch, dtype: type
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to the indices of the rows that contain it and its weights in those rows."""
    terms = batch["terms"].flatten().to_numpy()
    order = np.argsort(terms, kind="stable")
    starts = np.flatnonzero(run_start_mask(terms[order]))
    row_indices = np.repeat(np.arange(batch.num_rows), batch["terms"].value_lengths())[
        order
    ]
    weights = batch["weights"].flatten().to_numpy().astype(dtype)[order]
    posting_lists = zip(
        np.split(row_indices, starts[1:]), np.split(weights, starts[1:])
    )
    return dict(zip(terms[order][starts].tolist(), posting_lists))


def _accumulate_scores(
    scores: np.ndarray,
    query_indices,
    query_weights,
    candidate_indices,
    candidate_weights,
) -> None:
    """Add one term's contribution (query weight times candidate weight) to `scores` in place."""
    if len(candidate_indices) * 8 < scores.shape[1]:
        scores[np.ix_(query_indices, candidate_indices)] += np.outer(
            query_weights, candidate_weights
        )
    else:
        # Densify a long posting list once so that each query can update its whole row.
        dense_weights = np.zeros(scores.shape[1], scores.dtype)
        dense_weights[candidate_indices] = candidate_weights
        scores[query_indices] += np.outer(query_weights, dense_weights)


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `k` scores. Ties go to the lowest column."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | (is_tied & (is_tied.cumsum(axis=1) <= remaining_slots))
    )


def _top_k_in_tile(
    queries: pa.RecordBatch, shard: pa.RecordBatch, k: int
) -> np.ndarray:
    """Return query id, candidate id and score for each query's top `k`. `shard` must be sorted by id."""
    results = [np.empty((3, 0), np.int64)]
    if queries.num_rows and shard.num_rows:
        # The product of the norms bounds every sum. Use Python integers if int64 could overflow.
        score_bound = pc.max(queries["norm"]).as_py() * pc.max(shard["norm"]).as_py()
        dtype = (
            np.int32
            if score_bound < 2**30
            else np.int64 if score_bound < 2**62 else object
        )
        postings = _build_posting_lists(shard, dtype)
        query_ids = queries["vec_id"].to_numpy()
        vec_ids = shard["vec_id"].to_numpy()
        batch_size = max(1, _MAX_SCORE_CELLS // shard.num_rows)
        for offset in range(0, queries.num_rows, batch_size):
            query_batch = queries.slice(offset, batch_size)
            scores = np.zeros((query_batch.num_rows, shard.num_rows), dtype)
            for term, query_postings in _build_posting_lists(
                query_batch, dtype
            ).items():
                if term in postings:
                    _accumulate_scores(scores, *query_postings, *postings[term])
            if dtype is object:
                scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
            rows, columns = _select_top_k(scores, k)
            results.append(
                [query_ids[offset + rows], vec_ids[columns], scores[rows, columns]]
            )
    return np.concatenate(results, axis=1)


def top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    skip_own_id: bool = False,
    postings_per_block: int = POSTINGS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs use the sparse schema produced by `quantise`: a unique `vec_id`, distinct `terms` and
    their integer `weights`. Missing terms have weight 0, so vectors may differ in length, and a
    candidate with no terms in common scores 0. Ties go to the smaller id. A query with fewer than `k`
    candidates returns all of them, or no rows if there are none. Scores that overflow 64 bits are
    clamped to the long range. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    posting_count = F.size("terms") + 1
    n_blocks = estimate_group_count(queries_df, posting_count, postings_per_block)
    n_shards = estimate_group_count(candidates_df, posting_count, postings_per_block)
    norm = F.sqrt(F.aggregate("weights", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))

    def assign_tiles(df: DataFrame, is_query: bool) -> DataFrame:
        df = df.select("vec_id", "terms", "weights", norm.alias("norm"))
        block = (
            hash_group_id(n_blocks, "vec_id")
            if is_query
            else explode_group_ids(n_blocks)
        )
        shard = (
            explode_group_ids(n_shards)
            if is_query
            else hash_group_id(n_shards, "vec_id")
        )
        return df.withColumns(
            {"block": block, "shard": shard, "is_query": F.lit(is_query)}
        )

    def search_tile(tile: pa.RecordBatch) -> Columns:
        shard = tile.filter(pc.invert(tile["is_query"])).sort_by("vec_id")
        results = _top_k_in_tile(tile.filter(tile["is_query"]), shard, k + skip_own_id)
        return dict(zip(("query_id", "vec_id", "score"), results))

    tiles_df = assign_tiles(queries_df, True).unionByName(
        assign_tiles(candidates_df, False)
    )
    tiles_df = tiles_df.withColumn("group", F.col("block") * n_shards + F.col("shard"))
    schema = "query_id long, vec_id long, score long"
    results_df = map_numbered_groups(tiles_df, n_blocks * n_shards, search_tile, schema)
    if skip_own_id:
        results_df = results_df.filter("query_id != vec_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
