"""Incremental token counts that are updated on edits without re-encoding the whole document.

Each document has a segment tree whose leaves are short runs of pre-tokens. Every node stores the
character and token counts of its subtree. An edit looks up the leaves that it overlaps, extended by
the context that their boundaries depend on. Only those leaves are re-encoded, and their ancestors'
sums are updated. The root always holds the counts for the whole text.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.arrays import to_utf8_buffer
from roadflow.llm.encoding import SPLIT_CONTEXT, Encoder, load_encoder
from roadflow.llm.id_filter import filter_ids
from roadflow.llm.tasks import Columns, map_texts
from roadflow.sources.scratch import materialize

EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"

_TOKEN_COUNTS_SCHEMA = (
    "doc_id long, text string, tree binary, n_tokens long, n_tokens_before long, n_edits long, "
    "n_chars_encoded long"
)
_PRE_TOKENS_PER_LEAF = 16
_SUM_DTYPE = np.dtype("<i4")


def _build_leaves(prefix_sums: np.ndarray, n_leaves: int | None = None) -> np.ndarray:
    """Split pre-tokens evenly into leaves and return each leaf's character and token counts."""
    n_pre_tokens = len(prefix_sums) - 1
    n_leaves = n_leaves or max(1, -(-n_pre_tokens // _PRE_TOKENS_PER_LEAF))
    bounds = prefix_sums[np.arange(n_leaves + 1) * n_pre_tokens // n_leaves]
    return bounds[1:] - bounds[:-1]


class SegmentTree:
    """Array-backed segment tree. Row `n` of `nodes` holds node `n`'s character and token counts.
    The root is node 1, the children of `n` are `2n` and `2n + 1`, and leaves are the last half.
    """

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def of(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from `leaves`, padded to a power of two with empty leaves."""
        tree = cls(np.zeros((2 << (len(leaves) - 1).bit_length(), 2), _SUM_DTYPE))
        tree._assign(0, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        """Deserialise a tree from the raw bytes of its `nodes` array."""
        return cls(np.frombuffer(data, _SUM_DTYPE).reshape(-1, 2).copy())

    def total(self) -> tuple[int, int]:
        """Return the character and token counts of the whole text."""
        return tuple(self.nodes[1].tolist())

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf at `position`, clamped to the text."""
        n_leaves, node, start = len(self.nodes) // 2, 1, 0
        position = max(0, min(position, self.nodes.item(1, 0) - 1))
        while node < n_leaves:
            node *= 2
            if position >= start + self.nodes.item(node, 0):
                start += self.nodes.item(node, 0)
                node += 1
        return node - n_leaves, start, start + self.nodes.item(node, 0)

    def _assign(self, first: int, leaves: np.ndarray) -> None:
        low = len(self.nodes) // 2 + first
        high = low + len(leaves)
        self.nodes[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self.nodes[2 * low : 2 * high]
            np.add(children[::2], children[1::2], out=self.nodes[low:high])

    def replace(self, first: int, last: int, prefix_sums: np.ndarray) -> None:
        """Replace leaves `first` to `last`, rebuilding with more leaves if they grow too large."""
        n_leaves = last - first + 1
        if len(prefix_sums) <= 2 * _PRE_TOKENS_PER_LEAF * n_leaves:
            self._assign(first, _build_leaves(prefix_sums, n_leaves))
        else:
            old = self.nodes[len(self.nodes) // 2 :]
            tail = old[last + 1 :]
            leaves = np.concatenate(
                [old[:first], _build_leaves(prefix_sums), tail[tail[:, 0] > 0]]
            )
            self.nodes = SegmentTree.of(leaves).nodes


class _EditRegion(NamedTuple):
    """Leaves `first` to `last`, their original span `start` to `end`, and their edited `text`."""

    first: int
    last: int
    start: int
    end: int
    text: str


def _compute_prefix_sums(encoder: Encoder, texts: list[str]) -> Iterator[np.ndarray]:
    """Return each text's character and token prefix sums at its pre-token boundaries."""
    array = pa.array(texts, pa.large_string())
    encoded = encoder.encode(array)
    continuations = np.flatnonzero(to_utf8_buffer(array)[0] & 0xC0 == 0x80)
    char_bounds = encoded.byte_bounds - np.searchsorted(
        continuations, encoded.byte_bounds
    )
    prefix_sums = np.stack([char_bounds, encoded.id_bounds], axis=1)
    text_bounds = encoded.first_fragments.tolist()
    return (
        prefix_sums[first : last + 1]
        for first, last in zip(text_bounds, text_bounds[1:])
    )


def _normalise_edits(
    edits: list[dict | None] | None, length: int
) -> list[tuple[int, int, str]]:
    """Return sorted, non-overlapping (start, end, replacement) tuples, clamped to the text."""
    valid_edits = (edit for edit in edits or [] if edit and edit["start"] is not None)
    normalised, last_end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], last_end), length)
        last_end = min(max(edit["start"] + (edit["length"] or 0), start), length)
        normalised.append((start, last_end, edit["replacement"] or ""))
    return normalised


def _splice(text: str, start: int, end: int, edits: list[tuple[int, int, str]]) -> str:
    """Return `text[start:end]` with `edits` applied. The edits must lie within that range."""
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += text[start:edit_start], replacement
        start = edit_end
    return "".join([*parts, text[start:end]])


def _find_edit_regions(
    tree: SegmentTree, text: str, edits: list[tuple[int, int, str]]
) -> list[_EditRegion]:
    """Return the leaf ranges affected by the edits and their context, merging any overlaps."""
    spans = []
    for edit in edits:
        first, start, _ = tree.locate(edit[0] - SPLIT_CONTEXT)
        last, _, end = tree.locate(edit[1] + SPLIT_CONTEXT)
        span_edits = []
        if spans and first <= spans[-1][1]:
            first, _, start, _, span_edits = spans.pop()
        span_edits.append(edit)
        spans.append((first, last, start, end, span_edits))
    return [_EditRegion(*span[:4], _splice(text, *span[2:])) for span in spans]


def _count_batch_tokens(batch: pa.RecordBatch, encoder: Encoder) -> Columns:
    raw_texts = batch["text"].to_pylist()
    texts = [text or "" for text in raw_texts]
    trees = [
        data and SegmentTree.from_bytes(data) for data in batch["tree"].to_pylist()
    ]
    stale_rows = [
        row
        for row, tree in enumerate(trees)
        if not tree or tree.total()[0] != len(texts[row])
    ]
    for row, prefix_sums in zip(
        stale_rows, _compute_prefix_sums(encoder, [texts[row] for row in stale_rows])
    ):
        trees[row] = SegmentTree.of(_build_leaves(prefix_sums))
    n_tokens_before = [tree.total()[1] for tree in trees]

    edits = list(map(_normalise_edits, batch["edits"].to_pylist(), map(len, texts)))
    regions = list(map(_find_edit_regions, trees, texts, edits))
    # Process regions in reverse so that inserted leaves do not shift those still pending.
    pending = [
        (tree, region)
        for tree, doc_regions in zip(trees, regions)
        for region in reversed(doc_regions)
    ]
    region_sums = _compute_prefix_sums(encoder, [region.text for _, region in pending])
    for (tree, region), prefix_sums in zip(pending, region_sums):
        tree.replace(region.first, region.last, prefix_sums)
    return {
        "doc_id": batch["doc_id"],
        "text": [
            _splice(text, 0, len(text), doc_edits) if doc_edits else raw_text
            for text, doc_edits, raw_text in zip(texts, edits, raw_texts)
        ],
        "tree": [tree.nodes.tobytes() for tree in trees],
        "n_tokens": [tree.total()[1] for tree in trees],
        "n_tokens_before": n_tokens_before,
        "n_edits": list(map(len, edits)),
        "n_chars_encoded": [
            sum(len(region.text) for region in doc_regions) for doc_regions in regions
        ],
    }


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Count each row's tokens using the vocabulary file `tokenizer`.

    Returns `doc_id`, `text`, `n_tokens` and `tree`. Store the result and pass it to `apply_edits`
    when texts change. A null or empty text has no tokens. Rows are counted independently,
    regardless of their id, and other columns are ignored.
    """
    unedited_df = documents.select(
        "doc_id", "text", F.lit(None).cast(EDITS_TYPE).alias("edits")
    )
    return apply_edits(unedited_df, tokenizer, tree=None).select(
        "doc_id", "text", "n_tokens", "tree"
    )


def apply_edits(
    documents: DataFrame, tokenizer: str, tree: str | None = "tree"
) -> DataFrame:
    """Apply each row's `edits` to its `text`, and update its `tree` and `n_tokens`.

    An edit replaces `length` characters from `start`, a zero-based code point offset into the
    original text. Edits are applied in order of `start`, with ties in list order. Each range is
    clipped to exclude anything outside the text or already replaced by an earlier edit. A null
    list, edit or start is a no-op; a null length is 0, and a null replacement or text is treated as
    empty. The result also has `n_tokens_before`, `n_edits` and `n_chars_encoded`, the number of
    characters re-encoded for the edits.

    `tree` names a column of trees built with the same vocabulary. A tree is rebuilt first if it is
    null or does not match the text's length; `tree=None` rebuilds all of them. Rows are processed
    independently, and other columns are ignored.
    """

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return _count_batch_tokens(batch, load_encoder(tokenizer))

    input_df = documents.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8("text").alias("text"),
        (F.col(tree) if tree else F.lit(None)).cast("binary").alias("tree"),
        F.col("edits").cast(EDITS_TYPE),
    )
    return map_texts(input_df, count_batch, _TOKEN_COUNTS_SCHEMA)


def join_edit_log(token_counts: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Join stored token counts to the edit log of a single revision, adding an `edits` column.

    The log has one row per edit: `doc_id`, `start`, `length` and `replacement`. Rows are
    deduplicated, and edits with the same start are applied shortest first. Documents without edits
    are excluded because their stored counts are still valid.
    """
    edit = F.struct("start", "length", "replacement")
    edits_df = edit_log.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(edit)).alias("edits")
    )
    edits_df = materialize(edits_df, "edits")
    affected_df = filter_ids(token_counts, edits_df.select("doc_id"), keep=True)
    return affected_df.select("doc_id", "text", "tree").join(edits_df, "doc_id")


def build_regex_edits(documents: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return each row's `doc_id` and `text`, with `edits` that replace every match of a rule.

    `rules` maps regular expressions to replacement templates, both in Python `re` syntax.
    """
    compiled_rules = [
        (re.compile(pattern), template) for pattern, template in rules.items()
    ]

    def find_edits(batch: pa.RecordBatch) -> Columns:
        edits = [
            [
                (match.start(), match.end() - match.start(), match.expand(template))
                for pattern, template in compiled_rules
                for match in pattern.finditer(text or "")
            ]
            for text in batch["text"].to_pylist()
        ]
        return {"doc_id": batch["doc_id"], "text": batch["text"], "edits": edits}

    input_df = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return map_texts(
        input_df, find_edits, f"doc_id long, text string, edits {EDITS_TYPE}"
    )
