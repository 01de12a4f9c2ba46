"""Writing-style statistics for text in any language with whitespace-delimited words."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.arrays import (
    byte_mask,
    bounds_to_sequence_ids,
    run_start_mask,
    sums,
    to_utf8_buffer,
)
from roadflow.llm.tasks import Columns, map_texts
from roadflow.llm.words import WHITE_SPACE, TokenizedTexts, split_words

_SENTENCE_MARKS = b".?!"
_PUNCTUATION = b".,;:'\"()-"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": _PUNCTUATION,
    "exclamations": b"!?",
    "symbols": string.punctuation.encode().translate(None, _PUNCTUATION + b"!?"),
}
_NGRAM_WORDS = 3


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _compute_repetition_ratios(
    codes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two ratios per sequence of 32-bit codes: the fraction that repeat any earlier code,
    and the fraction that are repeats of the most frequent code."""
    keys = np.sort(bounds_to_sequence_ids(bounds) << 32 | codes)
    run_starts = np.flatnonzero(run_start_mask(keys))
    repeats = np.diff(run_starts, append=len(keys)) - 1
    sequence_ids = keys[run_starts] >> 32
    lengths = np.diff(bounds)
    max_repeats = np.zeros_like(lengths)
    np.maximum.at(max_repeats, sequence_ids, repeats)
    return _safe_ratio(
        np.bincount(sequence_ids, repeats, len(lengths)), lengths
    ), _safe_ratio(max_repeats, lengths)


def _hash_word_ngrams(words: TokenizedTexts) -> np.ndarray:
    """Return a 32-bit hash of the n-gram starting at each word, truncated at the end of its text."""
    word_hashes = words.hashes()
    sequence_ids = bounds_to_sequence_ids(words.bounds)
    ngram_hashes = word_hashes.copy()
    for offset in range(1, _NGRAM_WORDS):
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes[:-offset] += word_hashes[offset:] * (
            sequence_ids[offset:] == sequence_ids[:-offset]
        )
    return (ngram_hashes >> 32).view(np.int64)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute statistics over each full text, keyed by name. All are 0 for a null or empty text."""
    data, bounds = to_utf8_buffer(texts)
    stats = {"log_bytes": np.log1p(np.diff(bounds))}
    for name, class_bytes in _BYTE_CLASSES.items():
        counts = np.diff(
            np.searchsorted(np.flatnonzero(byte_mask(data, class_bytes)), bounds)
        )
        stats[name] = _safe_ratio(counts, np.diff(bounds))

    words = split_words(texts, WHITE_SPACE)
    n_words = np.diff(words.bounds)
    lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    stats["log_word_bytes"] = np.log1p(
        _safe_ratio(sums(lengths, words.bounds), n_words)
    )
    stats["short_words"] = _safe_ratio(
        sums((lengths >= 2) & (lengths <= 4), words.bounds), n_words
    )
    stats["long_words"] = _safe_ratio(sums(lengths > 12, words.bounds), n_words)
    stats["repeated_words"], stats["top_word"] = _compute_repetition_ratios(
        words.codes, words.bounds
    )
    stats["repeated_phrases"], stats["top_phrase"] = _compute_repetition_ratios(
        _hash_word_ngrams(words), words.bounds
    )

    lines = split_words(texts, b"\r\n")
    n_lines = np.diff(lines.bounds)
    line_data, line_bounds = to_utf8_buffer(lines.vocabulary)
    has_terminal_punctuation = byte_mask(
        line_data[line_bounds[1:] - 1], _SENTENCE_MARKS
    )[lines.codes]
    stats["log_line_words"] = np.log1p(_safe_ratio(n_words, n_lines))
    stats["finished_lines"] = _safe_ratio(
        sums(has_terminal_punctuation, lines.bounds), n_lines
    )
    stats["repeated_lines"] = _compute_repetition_ratios(lines.codes, lines.bounds)[0]
    return stats


def compute_document_statistics(documents_df: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and a `statistics` array from `compute_text_statistics` on its `text`."""

    def compute_batch_statistics(batch: pa.RecordBatch) -> Columns:
        matrix = np.column_stack(
            list(compute_text_statistics(batch["text"]).values())
        ).astype(np.float32)
        offsets = np.arange(batch.num_rows + 1) * matrix.shape[1]
        statistics = pa.ListArray.from_arrays(offsets, matrix.ravel())
        return {"doc_id": batch["doc_id"], "statistics": statistics}

    texts_df = documents_df.select(F.col("doc_id").cast("long"), "text")
    return map_texts(
        texts_df, compute_batch_statistics, "doc_id long, statistics array<float>"
    )
