"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Stage output is materialized as Parquet in
the session's shared scratch directory, so losing an executor only recomputes tasks of the current
stage. All stages but the last preserve the input columns, and empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from roadflow.llm import decontamination, jaccard, language, pseudonyms, queries
from roadflow.llm.corpus import held_out, deduplicate_by_key, quoted, read_table
from roadflow.session import build_session
from roadflow.sources.scratch import materialize, release_scratch


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not predominantly in one of the corpus languages.

    Null texts and texts without letters are dropped, as is every document if none has a `lang`
    label. Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`, keeping
    the text that sorts last.
    """
    other_columns = [name for name in docs.columns if name not in ("doc_id", "text")]
    docs = deduplicate_by_key(docs, "doc_id", "text", *other_columns).select(
        *map(quoted, docs.columns)
    )
    return language.drop_unidentified(
        docs, language.LanguageModel.fit(docs.filter(~held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each near-duplicate cluster. Texts without words are kept."""
    return jaccard.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item
    in full. Texts without words are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and `n_chars` is unchanged."""
    return docs.withColumn(
        "text", pseudonyms.pseudonymise_text("text", queries.get_pseudonym_key(spark))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces packed into training sequences, each with its token ids."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline in its own Spark session, write the output and clean up scratch data."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--tables", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    args = parser.parse_args()
    with build_session() as spark:
        try:
            run(spark, args.tables).write.parquet(args.output)
        finally:
            release_scratch(spark)


if __name__ == "__main__":
    main()
