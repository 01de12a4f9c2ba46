"""Pack documents into training sequences using first-fit decreasing bin packing.

Documents are hash-partitioned into groups of a few megabytes, so each group has the same length
distribution as the corpus regardless of source. Each group is tokenized and packed independently.
A document is split only into full sequences plus one remainder, so a document that fits in a
sequence is never split.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.arrays import to_binary_array, concat_ranges
from roadflow.llm.corpus import (
    estimate_group_count,
    deduplicate_by_key,
    hash_group_id,
    estimate_row_bytes,
)
from roadflow.llm.encoding import TOKEN_ID_DTYPE, load_encoder
from roadflow.llm.tasks import Columns, map_numbered_groups

GROUP_BYTES = 4 << 20

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. Equal-length items are placed in input order.

    Uses a tournament tree whose leaves hold each bin's free space and whose internal nodes hold the
    maximum of their children, so the first bin that fits is found in logarithmic time.
    """
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins[item], offsets[item] = node - num_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    seed: int = 0,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    Each `text` is tokenized with the vocabulary file at `tokenizer_path` and terminated with
    `end_id`, giving `doc_tokens` ids in total. A piece holds `length` of those ids beginning at
    `start`, stored as little-endian 32-bit `token_ids`, and is placed at `offset` in sequence
    `sequence_id`. Sequence ids are unique but not consecutive.

    A null or empty text encodes to just `end_id`. Rows with a null `doc_id` are dropped, duplicate
    ids keep the greatest text, and other columns are ignored. Empty input gives empty output. The
    result depends on `seed`, but not on input order or partitioning.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    deduplicated_df = deduplicate_by_key(documents, "doc_id", "text")
    num_groups = estimate_group_count(
        deduplicated_df, estimate_row_bytes(), group_bytes
    )

    def pack_group(group: pa.RecordBatch) -> Columns:
        group = group.sort_by("doc_id")
        token_ids, bounds = (
            load_encoder(tokenizer_path).encode(group["text"]).ended_with(end_id)
        )
        doc_lengths = np.diff(bounds)
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(group.num_rows), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
        bins, offsets = first_fit_decreasing(lengths, capacity)
        return {
            "doc_id": group["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": bins * num_groups + group["group"][0].as_py(),
            "offset": offsets,
            "token_ids": to_binary_array(
                token_ids, np.append(bounds[doc_indices] + starts, len(token_ids))
            ),
        }

    grouped_df = deduplicated_df.withColumn(
        "group", hash_group_id(num_groups, "doc_id", F.lit(seed))
    )
    return map_numbered_groups(grouped_df, num_groups, pack_group, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into one row per sequence, with `token_ids` padded to `capacity`.

    `n_tokens` is the token count before padding. `doc_ids` and `offsets` mark where each piece
    starts, for building attention masks.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences_df = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    padded = F.call_function(
        "rpad", token_ids, F.lit(capacity * TOKEN_ID_DTYPE.itemsize), padding
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        padded.alias("token_ids"),
    )
