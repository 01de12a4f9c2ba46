"""Candidate generation for the pigeonhole join: bucket sets by matching parity sketch cells.

Any two similar sets share at least one bucket. Most cells are unique in the corpus, and a set with
too many unique cells cannot have a match, so it is pruned. The remaining sets are assigned only to
the buckets of their rarest cells (prefix filtering), so boilerplate shared by many otherwise
different documents does not make them candidates.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    run_start_mask,
    to_utf8_buffer,
)
from roadflow.llm.corpus import estimate_group_count, estimate_row_bytes
from roadflow.llm.id_filter import filter_ids
from roadflow.llm.parity_sketch import (
    BAND_MASK,
    SPARE_BIT,
    build_band_sketches,
    shingle_sets,
)
from roadflow.llm.tasks import Columns, map_numbered_groups, map_texts
from roadflow.operators.keys import join_skewed_lookup
from roadflow.sources.scratch import materialize

CELLS_PER_SHARD = 1_000_000

_PROFILES_SCHEMA = (
    "doc_id long, n_bytes long, n_shingles long, fingerprint binary, "
    "bands array<struct<band: long, cells: long, overlap: long>>"
)


def profile_sets(
    texts_df: DataFrame, shingle_width: int, threshold_percent: int
) -> DataFrame:
    """Materialize a compact profile of each text: its sizes, `bands` and `representative`.

    The representative is the smallest `doc_id` with an identical shingle set. A text with an empty
    set is its own representative.
    """

    def profile_batch(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], shingle_width)
        band_stats = [
            (
                sketch.numbers,
                np.full(len(sketch.numbers), sketch.band),
                sketch.cells,
                sketch.overlaps,
            )
            for sketch in build_band_sketches(sets, threshold_percent)
        ]
        band_stats = np.concatenate(band_stats, axis=1)
        row_indices, *fields = band_stats[:, np.argsort(band_stats[0])]
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": batch["n_bytes"],
            "n_shingles": sets.sizes(),
            "fingerprint": [
                xxhash.xxh3_128_digest(sets.members(i)) for i in range(len(batch))
            ],
            "bands": pa.ListArray.from_arrays(
                lengths_to_bounds(np.bincount(row_indices, minlength=len(batch))),
                pa.StructArray.from_arrays(fields, ["band", "cells", "overlap"]),
            ),
        }

    profiles_df = map_texts(
        texts_df.withColumn("n_bytes", estimate_row_bytes()),
        profile_batch,
        _PROFILES_SCHEMA,
    )
    profiles_df = materialize(profiles_df, "shingle-sets")
    min_ids_df = profiles_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    representative = F.expr("if(n_shingles > 0, first, doc_id)")
    profiles_df = join_skewed_lookup(profiles_df, min_ids_df, "fingerprint").withColumn(
        "representative", representative
    )
    return materialize(profiles_df.drop("fingerprint", "first"), "representatives")


def _mark_duplicate_keys(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the first occurrence of each key, and all occurrences of duplicated keys."""
    is_first = run_start_mask(sorted_keys)
    return is_first, ~(is_first & np.roll(is_first, -1))


def _find_shared_cells(
    texts_df: DataFrame, shingle_width: int, threshold_percent: int, n_shards: int
) -> DataFrame:
    """Return the `doc_id` and key (as `bucket`) of every cell shared with another text's sketch.

    Cells are packed into arrays and shuffled by key. To limit skew, a key duplicated within an input
    batch is flagged as shared before the shuffle. Its first occurrence goes to the key's shard and
    the rest are salted by `doc_id`, so a hot key sends only one unsalted entry per batch to its shard.
    """

    def partition_cells(batch: pa.RecordBatch) -> Columns:
        sketches = list(
            build_band_sketches(
                shingle_sets(batch["text"], shingle_width), threshold_percent
            )
        )
        keys = np.concatenate([sketch.keys for sketch in sketches])
        row_indices = np.concatenate(
            [np.repeat(sketch.numbers, sketch.cells) for sketch in sketches]
        )
        key_order = np.argsort(keys)
        needs_salt, is_duplicate = np.empty((2, len(keys)), bool)
        is_first, is_duplicate[key_order] = _mark_duplicate_keys(keys[key_order])
        needs_salt[key_order] = ~is_first
        doc_ids = batch["doc_id"].to_numpy()[row_indices]
        shard_ids = ((keys >> 8) + needs_salt * doc_ids) % n_shards
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable"
        )
        starts = np.flatnonzero(run_start_mask(shard_ids[order]))
        bounds = np.append(starts, len(order))
        return {
            "group": shard_ids[order[starts]],
            "keys": to_binary_array((keys | is_duplicate * SPARE_BIT)[order], bounds),
            "doc_ids": to_binary_array(doc_ids[order], bounds),
        }

    def filter_shared_cells(shard: pa.RecordBatch) -> Columns:
        flagged_keys, doc_ids = (
            to_utf8_buffer(shard[name])[0].view(np.int64)
            for name in ("keys", "doc_ids")
        )
        order = np.argsort(flagged_keys & ~SPARE_BIT)
        flagged_keys = flagged_keys[order]
        keys = flagged_keys & ~SPARE_BIT
        is_shared = _mark_duplicate_keys(keys)[1] | (keys != flagged_keys)
        return {"doc_id": doc_ids[order[is_shared]], "bucket": keys[is_shared]}

    # Sort so that a retried task sees the same batches and routes every cell to the same shard.
    sorted_df = texts_df.sortWithinPartitions("doc_id")
    sharded_df = map_texts(
        sorted_df, partition_cells, "group long, keys binary, doc_ids binary"
    )
    return map_numbered_groups(
        sharded_df, n_shards, filter_shared_cells, "doc_id long, bucket long"
    )


def bucket_members(
    texts_df: DataFrame,
    profiles_df: DataFrame,
    shingle_width: int,
    threshold_percent: int,
) -> DataFrame:
    """Materialize `bucket` and `doc_id` rows such that any two similar representatives share a bucket.

    If a match must share `overlap` of a set's keys, the rarest shared key cannot be among the set's
    `overlap - 1` most frequent keys, so those are dropped. Each row also includes the text's
    `n_bytes` and its `novelty`: the mean of 1 / document frequency over its cells.
    """
    duplicates_df = profiles_df.filter("doc_id != representative").select("doc_id")
    bands_df = profiles_df.filter("doc_id = representative").select(
        "doc_id", "n_bytes", F.inline("bands")
    )
    n_shards = estimate_group_count(bands_df, F.col("cells"), CELLS_PER_SHARD)
    shared_df = _find_shared_cells(
        filter_ids(texts_df, duplicates_df, keep=False),
        shingle_width,
        threshold_percent,
        n_shards,
    )

    band_buckets = shared_df.groupBy(
        "doc_id", F.col("bucket").bitwiseAND(BAND_MASK).alias("band")
    )
    band_buckets = band_buckets.agg(F.collect_list("bucket").alias("buckets")).join(
        bands_df, ["doc_id", "band"]
    )
    candidates_df = band_buckets.filter(F.size("buckets") >= F.col("overlap")).select(
        "doc_id",
        "band",
        "n_bytes",
        "cells",
        (F.size("buckets") - F.col("overlap") + 1).cast("int").alias("entries"),
        "buckets",
    )
    candidates_df = materialize(candidates_df, "shared-cells")

    cells_df = candidates_df.select(
        "doc_id", "band", F.explode("buckets").alias("bucket")
    )
    cell_counts_df = join_skewed_lookup(
        cells_df, cells_df.groupBy("bucket").count(), "bucket"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "bucket"))).bucket
    sorted_buckets_df = cell_counts_df.groupBy("doc_id", "band").agg(
        rarest_first.alias("buckets"),
        F.sum(1 - 1 / F.col("count")).alias("familiarity"),
    )
    members_df = sorted_buckets_df.join(
        candidates_df.drop("buckets"), ["doc_id", "band"]
    ).select(
        F.explode(F.slice("buckets", 1, F.col("entries"))).alias("bucket"),
        "doc_id",
        "n_bytes",
        F.expr("float(1 - familiarity / cells) AS novelty"),
    )
    return materialize(members_df, "bucket-members")
