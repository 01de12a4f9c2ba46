"""Test the corpus queries and pipeline on the generated tables."""

import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadflow.llm import __main__ as command_line
from roadflow.llm import queries, queries_sql
from roadflow.llm.corpus import read_table
from roadflow.llm.encoding import TOKEN_ID_DTYPE
from tests.llm.samples import make_edge_case_rows, reference_token_ids, table
from tests.support import assert_matches_sql, connect_duckdb, get_data_folder

PII_PATTERN = (
    r"\S+@\S+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|password=\w+"
)


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return dict(
        sorted(
            read_table(spark, folder, "documents").select("doc_id", "text").collect()
        )
    )


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, TOKEN_ID_DTYPE))


@pytest.mark.parametrize(
    "name",
    ["nearest_vectors", "benchmark_overlap", "archived_pages", "near_duplicate_groups"],
)
def test_cli_query_matches_reference_sql(spark, folder, tmp_path, name):
    arguments = [name, "--tables", folder, "--output", f"{tmp_path}/result"]
    command_line.run(spark, command_line.parse_arguments(arguments))
    result = spark.read.parquet(f"{tmp_path}/result")
    assert_matches_sql(result, getattr(queries_sql, name.upper()), folder)


def test_packed_pieces_match_reference_token_ids(spark, folder, texts):
    ids_by_doc = {
        i: [*token_ids, 0]
        for i, token_ids in zip(
            texts, reference_token_ids(queries.BYTE_VOCABULARY, texts.values())
        )
    }
    pieces = queries.packed_sequences(spark, folder).collect()
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, ids_by_doc.values()))
    assert total_tokens > 0.98 * 1024 * len({piece.sequence_id for piece in pieces})


def test_stored_records_match_reference_token_ids(spark, folder, texts):
    ids = [
        [*token_ids, 2]
        for token_ids in reference_token_ids(queries.WORD_VOCABULARY, texts.values())
    ]
    expected = zip(
        texts, np.cumsum([0, *map(len, ids)]), map(len, ids), map(checksum, ids)
    )
    assert sorted(queries.stored_token_records(spark, folder).collect()) == list(
        expected
    )


def test_token_counts_before_and_after_cleanup_match_full_recount(spark, folder, texts):
    cleaned = list(texts.values())
    for pattern, replacement in queries.CLEAN_UP_RULES.items():
        cleaned = [re.sub(pattern, replacement, text) for text in cleaned]
    counts = [
        map(len, reference_token_ids(queries.BYTE_VOCABULARY, batch))
        for batch in (texts.values(), cleaned)
    ]
    result = sorted(queries.tokens_around_clean_up(spark, folder).collect())
    assert [row[:3] for row in result] == list(zip(texts, *counts))


def test_replaces_all_pii_and_leaves_other_texts_unchanged(spark, folder, texts):
    result = queries.pseudonymised_documents(spark, folder).collect()
    assert len(result) == len(texts) and any(row.n_replaced for row in result)
    for row in result:
        assert not any(
            value in row.text for value in re.findall(PII_PATTERN, texts[row.doc_id])
        )
        assert (row.text == texts[row.doc_id]) == (row.n_replaced == 0)


def test_language_accuracy_on_held_out_documents(spark, folder):
    result = queries.document_languages(spark, folder).filter("held_out")
    labelled_df = result.join(read_table(spark, folder, "documents"), "doc_id")
    assert labelled_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97


def test_quality_recall_per_class_on_held_out_documents(spark):
    folder = get_data_folder("sf0.1")
    result = queries.quality_scores(spark, folder).filter("held_out")
    by_class = result.join(read_table(spark, folder, "labels"), "doc_id").groupBy(
        "quality"
    )
    recalls = dict(by_class.agg(F.expr("avg(int(predicted = quality))")).collect())
    assert recalls[0] > 0.7 and recalls[1] > 0.95


def test_each_pipeline_stage_produces_expected_output(spark, folder, tmp_path):
    documents, outputs = read_table(spark, folder, "documents"), {}
    input_dtypes = documents.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert documents.dtypes == input_dtypes
        stage(spark, documents, folder).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        documents = read_table(spark, f"{tmp_path}/{name}", "documents")
        outputs[name] = {row.doc_id: row for row in documents.collect()}

    def query_doc_ids(sql: str, condition: str, source_stage: str) -> set[int]:
        connection = connect_duckdb(f"{tmp_path}/{source_stage}")
        connection.execute(
            f"CREATE VIEW benchmark AS FROM '{folder}/benchmark.parquet'"
        )
        return {
            row[0]
            for row in connection.sql(f"FROM ({sql}) WHERE {condition}").fetchall()
        }

    deduplicated_ids = query_doc_ids(
        queries_sql.NEAR_DUPLICATE_GROUPS, "doc_id = component_id", "language_id"
    )
    uncontaminated_ids = query_doc_ids(
        queries_sql.BENCHMARK_OVERLAP, "NOT contaminated", "near_duplicates"
    )
    assert (
        len(outputs["language_id"])
        > 0.99 * read_table(spark, folder, "documents").count()
    )
    assert (
        outputs["language_id"].keys()
        > outputs["near_duplicates"].keys()
        == deduplicated_ids
    )
    assert (
        deduplicated_ids
        > uncontaminated_ids
        == outputs["decontamination"].keys()
        == outputs["pii"].keys()
    )
    assert outputs["pii"] != outputs["decontamination"]
    assert all(row.n_chars == len(row.text) for row in outputs["pii"].values())
    token_ids = reference_token_ids(
        queries.BYTE_VOCABULARY, [row.text for row in outputs["pii"].values()]
    )
    packed_counts = {
        doc_id: piece.doc_tokens - 1 for doc_id, piece in outputs["packing"].items()
    }
    assert packed_counts == dict(zip(outputs["pii"], map(len, token_ids)))


@pytest.mark.parametrize(
    "rows, kept",
    [([], set()), (make_edge_case_rows(), {-4, -5, -7, -(2**63), 2**63 - 1})],
)
def test_pipeline_handles_empty_input_and_edge_case_rows(spark, tmp_path, rows, kept):
    documents = table(
        spark, [(*row, "xx") for row in rows], "doc_id long, text string, lang string"
    )
    documents = documents.withColumn("meta.data", F.expr("map('key', 1)"))
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = table(spark, [(1, "same row"), (2, None)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {
        piece.doc_id for piece in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == kept
