"""Benchmark decontamination: detect and drop training documents that overlap a benchmark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.id_filter import filter_ids
from roadflow.llm.phrase_index import PhraseIndex
from roadflow.sources.scratch import scratch_path

WINDOW = 10


def index_corpus(documents: DataFrame) -> PhraseIndex:
    """Build a temporary index in shared scratch storage. Use `PhraseIndex.build` to persist one."""
    return PhraseIndex.build(
        documents, scratch_path(documents.sparkSession, "phrase-index")
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. `spans` must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        newly_covered = max_end - F.greatest(acc.reach, span.start)
        return F.struct(
            (acc.total + newly_covered).alias("total"), max_end.alias("reach")
        )

    return F.aggregate(
        spans, F.expr("named_struct('total', 0L, 'reach', 0L)"), merge_span
    ).total


def compute_contamination(
    index: PhraseIndex, benchmark: DataFrame, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Return `n_words`, `n_hit`, `item_ids` and `contaminated` for every indexed document.

    `n_hit` counts the words inside a match of any benchmark item's window, as defined by
    `PhraseIndex.search`. `item_ids` holds the distinct ids of the matched items as sorted strings;
    an item with a null id counts towards `n_hit` but is not listed. A document without words is
    never contaminated, and an empty benchmark contaminates no documents.
    """
    spans = F.array_sort(F.collect_set(F.struct("start", "end")))
    hits = index.search(benchmark, window, slop).groupBy("doc_id")
    hits = hits.agg(
        spans.alias("spans"), F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
    return (
        index.documents()
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce(_count_covered_positions(F.col("spans")), F.lit(0)).alias(
                "n_hit"
            ),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.col("spans").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Drop the rows of `documents` whose `doc_id` is contaminated, preserving all columns."""
    contaminated_ids = (
        index_corpus(documents)
        .search(benchmark, window, slop)
        .select("doc_id")
        .distinct()
    )
    return filter_ids(documents, contaminated_ids, keep=False)
