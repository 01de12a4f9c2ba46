"""Queries that run each operator on a directory of corpus tables, using training-run settings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import (
    decontamination,
    packing,
    pseudonyms,
    search,
    token_counts,
    warc,
)
from roadflow.llm.corpus import held_out, read_table
from roadflow.llm.encoding import tokenizer_path
from roadflow.llm.jaccard import JaccardJoin
from roadflow.llm.language import LanguageModel
from roadflow.llm.page_archive import build_page_chunks, parse_page_id
from roadflow.llm.quality import QualityModel
from roadflow.llm.text_statistics import compute_document_statistics
from roadflow.llm.token_records import TokenRecords
from roadflow.sources.scratch import materialize, scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 1024
GOOD_FROM_SCORE = 0.7

PSEUDONYM_KEY_SETTING = "spark.roadflow.pseudonym.secret"
_TRIAL_KEY = "trial key, known to everyone"

# Light text cleaning: collapse repeated symbols and spaces, and mask long numbers.
CLEAN_UP_RULES = {r"([!#$%&*=_~])\1+": r"\1", "  +": " ", "[0-9][0-9]{8,}": "<number>"}

_log = logging.getLogger(__name__)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the configured pseudonymisation key, or warn and fall back to a public trial key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        _log.warning(
            "%s is not set, so anyone can reverse the pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return key or _TRIAL_KEY


def build_packed_pieces(documents_df: DataFrame) -> DataFrame:
    """Pack documents into 1024-token sequences; return each piece with its token ids and checksum."""
    pieces_df = packing.pack(
        documents_df, tokenizer_path(BYTE_VOCABULARY), SEQUENCE_TOKENS, end_id=0
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th vector, excluding itself."""
    vectors_df = materialize(
        search.quantise(read_table(spark, sf_dir, "embeddings")), "vectors"
    )
    return search.top_k(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5, skip_own_id=True
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packed_pieces(read_table(spark, sf_dir, "documents")).drop("token_ids")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise benchmark contamination per document: overlapping words and matched items."""
    index = decontamination.index_corpus(read_table(spark, sf_dir, "documents"))
    return decontamination.compute_contamination(
        index, read_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and summarise the records."""
    chunks_df = build_page_chunks(read_table(spark, sf_dir, "pages"))
    archives = warc.write_archives(chunks_df, scratch_path(spark, "archives"))
    return warc.summarise_records(warc.read_chunks(archives)).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return JaccardJoin(read_table(spark, sf_dir, "documents")).groups()


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    statistics_df = compute_document_statistics(read_table(spark, sf_dir, "documents"))
    statistics_df = materialize(statistics_df, "statistics")
    model = QualityModel.fit(
        statistics_df, read_table(spark, sf_dir, "labels").filter(~held_out())
    )
    return model.score(statistics_df).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM_SCORE).cast("int").alias("predicted"),
    )


def stored_token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as binary token id records, then read them back and summarise them."""
    documents_df = read_table(spark, sf_dir, "documents")
    path = scratch_path(spark, "token-records")
    records_df = TokenRecords.write(
        documents_df, path, tokenizer_path(WORD_VOCABULARY), end_id=2
    ).read()
    return records_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms, and report the kinds and number replaced."""
    documents_df = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    pseudonymised_df = pseudonyms.pseudonymise(documents_df, get_pseudonym_key(spark))
    return pseudonymised_df.withColumn("n_replaced", F.size("pii_kinds").cast("long"))


def tokens_around_clean_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count before and after cleaning, and the re-encoding cost."""
    edits_df = token_counts.build_regex_edits(
        read_table(spark, sf_dir, "documents"), CLEAN_UP_RULES
    )
    return token_counts.apply_edits(
        edits_df, tokenizer_path(BYTE_VOCABULARY), tree=None
    ).select(
        "doc_id",
        F.col("n_tokens_before").alias("n_tokens"),
        F.col("n_tokens").alias("n_tokens_cleaned"),
        "n_edits",
        "n_chars_encoded",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's languages with a model trained without the held-out documents."""
    documents_df = read_table(spark, sf_dir, "documents")
    predictions_df = LanguageModel.fit(documents_df.filter(~held_out())).predict(
        documents_df
    )
    return predictions_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.map_keys("proportions").alias("languages"),
        F.map_values("proportions").alias("proportions"),
    )
