"""A positional inverted index of a corpus, for exact phrase and proximity search.

The corpus is divided into segments of a few megabytes, each indexed by the task that reads it.
Posting lists are per term and per segment, so their length is bounded even for the most frequent
term. A search selects only the posting lists of its query terms and intersects them within each
segment, starting from each phrase's rarest term. A segment's lists are stored contiguously, so the
task that reads them can search them locally; only segments at a split boundary need a shuffle to be
reassembled.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    bounds_to_sequence_ids,
    concat_ranges,
    run_start_mask,
    to_utf8_buffer,
)
from roadflow.llm.corpus import (
    estimate_group_count,
    deduplicate_by_key,
    hash_group_id,
    estimate_row_bytes,
)
from roadflow.llm.tasks import (
    Columns,
    slice_by_weight,
    map_groups,
    map_partitions,
    map_texts,
)
from roadflow.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words
from roadflow.sources.scratch import materialize

ITEM_BLOCK_BYTES = 4 << 20

# Each row is either a posting list (a `term` and its positions in the segment, delta-encoded as
# 32-bit `gaps`) or the segment's final directory row (its document ids in order, with word counts).
_INDEX_SCHEMA = (
    "segment long, term binary, gaps binary, doc_ids array<long>, n_words array<long>"
)
# Identifies where a row was read from. A split is identified by its starting byte offset.
_SEGMENT_KEY = ("file", "split", "segment")
_MATCHES_SCHEMA = "doc_id long, item_id string, start long, end long"
_GAP_DTYPE = np.dtype("<u4")
_MAX_CANDIDATES_PER_BATCH = 1 << 20


def _index_segment(documents: pa.RecordBatch) -> Columns:
    words = split_words(documents["text"], NOT_ALPHANUMERIC)
    num_terms = len(words.vocabulary)
    postings = np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(words.codes)))
    positions = postings.astype(_GAP_DTYPE)
    bounds = lengths_to_bounds(np.bincount(words.codes, minlength=num_terms))
    gaps = np.diff(positions, prepend=_GAP_DTYPE.type(0))
    gaps[bounds[:-1]] = positions[bounds[:-1]]

    def build_directory_column(values) -> pa.Array:
        offsets = np.append(np.zeros(num_terms + 1, np.int32), np.int32(len(values)))
        return pa.ListArray.from_arrays(offsets, values)

    null_entry = pa.nulls(1, pa.large_binary())
    return {
        "segment": np.full(num_terms + 1, documents["doc_id"][0].as_py()),
        "term": pa.concat_arrays([words.vocabulary, null_entry]),
        "gaps": pa.concat_arrays([to_binary_array(gaps, bounds), null_entry]),
        "doc_ids": build_directory_column(documents["doc_id"]),
        "n_words": build_directory_column(np.diff(words.bounds)),
    }


class _Phrases(NamedTuple):
    """The distinct word windows of each item. Each row of `terms` holds term ids, padded with -1."""

    vocabulary: pa.Array
    terms: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, window: int) -> "_Phrases":
        lengths = np.diff(words.bounds)
        window_counts = np.where(lengths > 0, np.maximum(lengths - window + 1, 1), 0)
        item_indices = np.repeat(np.arange(len(lengths)), window_counts)
        positions = concat_ranges(words.bounds[:-1], window_counts)[
            :, None
        ] + np.arange(window)
        is_padding = positions >= words.bounds[item_indices + 1, None]
        codes = np.append(words.codes, np.int32(-1))
        rows = np.unique(
            np.column_stack([item_indices, codes[np.where(is_padding, -1, positions)]]),
            axis=0,
        )
        return cls(words.vocabulary, rows[:, 1:].astype(np.int32), rows[:, 0])


class _Segment:
    """One segment's decoded posting lists for the terms in a query vocabulary."""

    def __init__(self, rows: pa.RecordBatch, vocabulary: pa.Array):
        directory = rows.filter(rows["term"].is_null())
        self.doc_ids = directory["doc_ids"].flatten().to_numpy()
        self.doc_bounds = lengths_to_bounds(directory["n_words"].flatten().to_numpy())
        codes = pc.index_in(rows["term"], vocabulary)
        posting_lists = (
            pa.record_batch({"code": codes, "gaps": rows["gaps"]})
            .drop_null()
            .sort_by("code")
        )
        gap_bytes, byte_bounds = to_utf8_buffer(posting_lists["gaps"])
        bounds = byte_bounds // _GAP_DTYPE.itemsize
        list_indices = bounds_to_sequence_ids(bounds)
        prefix_sums = lengths_to_bounds(gap_bytes.view(_GAP_DTYPE))
        terms = posting_lists["code"].to_numpy().astype(np.int64)[list_indices]
        # Pack all lists into one sorted array of (term << 32 | position), ending with a sentinel.
        postings = terms << 32 | prefix_sums[1:] - prefix_sums[bounds[list_indices]]
        self.postings = np.append(postings, len(vocabulary) << 32)
        self.frequencies = np.bincount(terms, minlength=len(vocabulary))
        self.list_bounds = lengths_to_bounds(self.frequencies)

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's next occurrence at or after its position, or past the end if none."""
        base = terms.astype(np.int64) << 32
        return (
            self.postings.take(
                np.searchsorted(self.postings, base + positions), mode="clip"
            )
            - base
        )

    def _intersect(self, terms: np.ndarray, rarity_order: np.ndarray, slop: int):
        """Return the phrase index, start and end of each match. Matches may still span documents."""
        offsets = rarity_order[:, 0]
        rarest_terms = terms[np.arange(len(terms)), offsets]
        phrase_idx = np.repeat(np.arange(len(terms)), self.frequencies[rarest_terms])
        postings = self.postings[
            concat_ranges(
                self.list_bounds[rarest_terms], self.frequencies[rarest_terms]
            )
        ]
        start = ((postings & 0xFFFFFFFF) - offsets[phrase_idx])[:, None] - np.arange(
            slop + 1
        )
        phrase_idx = phrase_idx.repeat(slop + 1)[start.ravel() >= 0]
        start = start[start >= 0]
        for offsets in rarity_order.T[1:]:
            term = terms[phrase_idx, offsets[phrase_idx]]
            expected_pos = start + offsets[phrase_idx]
            is_candidate = (term < 0) | (
                self._next(term, expected_pos) <= expected_pos + slop
            )
            phrase_idx = phrase_idx[is_candidate]
            start = start[is_candidate]
        # Every term is now within `slop` of its expected position. Scan in order to find the end.
        end = start
        for term in terms[phrase_idx].T:
            end = np.where(term < 0, end, self._next(term, end) + 1)
        lengths = (terms >= 0).sum(axis=1)[phrase_idx]
        is_match = (self._next(terms[phrase_idx, 0], start) == start) & (
            end - start <= lengths + slop
        )
        return phrase_idx[is_match], start[is_match], end[is_match]

    def find(self, phrases: _Phrases, slop: int) -> np.ndarray:
        """Return the item index, start and end of each matching span, merging overlaps per item."""
        spans = np.empty((3, 0), np.int64)
        frequencies = np.append(self.frequencies, len(self.postings)).astype(np.int32)
        term_freqs = frequencies[phrases.terms]
        candidates = np.flatnonzero(term_freqs.all(axis=1))
        for batch_slice in slice_by_weight(
            term_freqs[candidates].min(axis=1), _MAX_CANDIDATES_PER_BATCH // (slop + 1)
        ):
            batch = candidates[batch_slice]
            phrase_idx, start, end = self._intersect(
                phrases.terms[batch], term_freqs[batch].argsort(), slop
            )
            in_same_doc = self.document_at(start) == self.document_at(end - 1)
            new_spans = np.stack([phrases.items[batch[phrase_idx]], start, end])[
                :, in_same_doc
            ]
            spans = _merge_overlaps(*np.concatenate([spans, new_spans], axis=1))
        return spans

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each position."""
        return np.searchsorted(self.doc_bounds, positions, side="right") - 1


def _merge_overlaps(
    items: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    starts = np.sort(items << 32 | starts)
    ends = np.sort(items << 32 | ends)
    is_span_start = run_start_mask(starts)
    is_span_start[1:] &= starts[1:] >= ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    return np.stack([starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF])


def _iter_segment_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Yield each segment's consecutive rows in each split, and whether they are known to be complete.

    A run is complete if it ends with the directory row and either starts a file or follows another
    segment.
    """

    def iter_slices() -> Iterator[tuple[tuple[int, int], int, pa.RecordBatch]]:
        for batch in batches:
            files, splits, segments = (batch[name].to_numpy() for name in _SEGMENT_KEY)
            starts = np.flatnonzero(run_start_mask(files, splits, segments))
            for start, end in pairwise([*starts.tolist(), batch.num_rows]):
                yield (files[start], splits[start]), segments[start], batch[start:end]

    for (_, split_offset), split_slices in groupby(iter_slices(), itemgetter(0)):
        for run_idx, (_, segment_slices) in enumerate(
            groupby(split_slices, itemgetter(1))
        ):
            rows = pa.concat_batches(
                [batch_slice for *_, batch_slice in segment_slices]
            )
            yield rows, (run_idx > 0 or split_offset == 0) and rows[
                "term"
            ].null_count > 0


def _search_segments(
    scan_df: DataFrame, search_fn: Callable[[pa.RecordBatch], Columns]
) -> DataFrame:
    """Apply `search_fn` to each segment of an unshuffled index scan and materialize the matches."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, is_complete in _iter_segment_runs(batches):
            if is_complete:
                matches = pa.record_batch(dict(search_fn(rows))).to_struct_array()
                yield {"found": matches, "cut": pa.nulls(len(matches))}
            else:
                partial_rows = rows.drop_columns(["file", "split"]).to_struct_array()
                yield {"found": pa.nulls(len(partial_rows)), "cut": partial_rows}

    schema = f"found struct<{_MATCHES_SCHEMA}>, cut struct<{_INDEX_SCHEMA}>"
    first_pass_df = materialize(
        map_partitions(scan_df, search_partition, schema), "matches"
    )
    partial_segments_df = first_pass_df.filter("cut IS NOT NULL").select("cut.*")
    second_pass_df = materialize(
        map_groups(partial_segments_df, ["segment"], search_fn, _MATCHES_SCHEMA),
        "matches",
    )
    return (
        first_pass_df.filter("found IS NOT NULL")
        .select("found.*")
        .unionByName(second_pass_df)
    )


class PhraseIndex:
    """A phrase index stored at `path`. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._rows = spark.read.schema(_INDEX_SCHEMA).parquet(path)

    @classmethod
    def build(cls, documents: DataFrame, path: str) -> "PhraseIndex":
        """Index every word of the `text` column and write the index to the new directory `path`.

        A null text has no words. Rows with a null `doc_id` are dropped, duplicate ids keep the
        greatest text, and other columns are ignored.
        """
        index_df = map_texts(
            deduplicate_by_key(documents, "doc_id", "text"),
            _index_segment,
            _INDEX_SCHEMA,
        )
        # Write one file per task so that no segment spans two files.
        index_df.write.option("maxRecordsPerFile", 0).parquet(path, compression="zstd")
        return cls(documents.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return the `doc_id` and `n_words` of every indexed document."""
        directories_df = self._rows.filter("term IS NULL")
        word_counts_df = directories_df.select(
            F.inline(F.arrays_zip("doc_ids", "n_words"))
        )
        return word_counts_df.toDF("doc_id", "n_words")

    def search(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = ITEM_BLOCK_BYTES,
    ) -> DataFrame:
        """Find the windows of each item's `text`, returning `doc_id`, `item_id`, `start` and `end`.

        A window is `window` consecutive words, or the whole item if it is shorter; an item with no
        words has no windows. A window matches where a document contains its words in order with at
        most `slop` other words in between, so 0 requires the exact phrase. Overlapping matches of
        the same item are merged. Positions are zero-based word offsets, `end` is exclusive, and
        `item_id` is returned as a string. Items are deduplicated, and other columns are ignored.

        Items are broadcast in blocks of about `block_bytes`, one block at a time.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be at least 1, and slop at least 0")
        items = items.select(F.col("item_id").cast("string"), "text").distinct()
        num_blocks = estimate_group_count(items, estimate_row_bytes(), block_bytes)
        block_id = hash_group_id(num_blocks, "item_id", "text")
        block_matches = (
            self._search_block(items.filter(block_id == i).toArrow(), window, slop)
            for i in range(num_blocks)
        )
        return reduce(DataFrame.unionByName, block_matches)

    def _search_block(self, items: pa.Table, window: int, slop: int) -> DataFrame:
        words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        block = _Phrases.of(words, window), items["item_id"].combine_chunks()
        broadcast_block = self.spark.sparkContext.broadcast(block)

        def search_segment(rows: pa.RecordBatch) -> Columns:
            phrases, item_ids = broadcast_block.value
            segment = _Segment(rows, phrases.vocabulary)
            item_idx, start, end = segment.find(phrases, slop)
            doc_idx = segment.document_at(start)
            return {
                "doc_id": segment.doc_ids[doc_idx],
                "item_id": item_ids.take(item_idx),
                "start": start - segment.doc_bounds[doc_idx],
                "end": end - segment.doc_bounds[doc_idx],
            }

        # Include a null term so that the null-safe join also keeps the directory rows.
        terms = pa.concat_arrays(
            [words.vocabulary.cast(pa.binary()), pa.nulls(1, pa.binary())]
        )
        query_terms_df = F.broadcast(
            self.spark.createDataFrame(pa.table({"wanted": terms}))
        )
        scan_df = self._rows.selectExpr(
            "*",
            "xxhash64(_metadata.file_path) AS file",
            "_metadata.file_block_start AS split",
        )
        filtered_df = scan_df.join(
            query_terms_df, F.col("term").eqNullSafe(F.col("wanted")), "left_semi"
        )
        matches_df = _search_segments(filtered_df, search_segment)
        broadcast_block.destroy()
        return matches_df
