"""Tests that ID filtering returns the same rows for any number of IDs and avoids shuffling text."""

import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm import id_filter, queries
from roadflow.llm.corpus import deduplicate_by_key
from roadflow.llm.id_filter import filter_ids
from tests.llm.samples import deduplicate_by_id, corpus, make_edge_case_rows
from tests.support import get_data_folder

ROWS = [*make_edge_case_rows(), *((doc_id, f"text {doc_id}") for doc_id in range(200))]
FILTER_IDS = {-6, -7, 2**63 - 1, 5000, *range(0, 200, 9)}


@pytest.fixture
def many_ids(monkeypatch):
    """Force the non-broadcast path and split each file into several row ranges."""
    monkeypatch.setattr(id_filter, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(id_filter, "_ROWS_PER_STRETCH", 7)


@pytest.fixture(scope="module")
def stored(scattered, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    df = corpus(scattered, ROWS).withColumns(
        {name: F.lit("extra") for name in ("_metadata", "id", "stretch")}
    )
    df.repartition(3).write.parquet(path)
    return scattered.read.parquet(path)


@pytest.fixture(scope="module")
def ids(scattered) -> DataFrame:
    return corpus(
        scattered, [(doc_id, "") for doc_id in [*FILTER_IDS, 9, None]]
    ).select("doc_id")


def get_query_plan(df: DataFrame) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def shuffles_text_column(df: DataFrame) -> bool:
    return bool(re.search(r"\) Exchange\nInput .*\btext#", get_query_plan(df)))


def assert_filtered(df: DataFrame, ids_df: DataFrame, keep: bool) -> DataFrame:
    result_df = filter_ids(df, ids_df, keep)
    expected = [row for row in df.collect() if (row.doc_id in FILTER_IDS) == keep]
    assert result_df.dtypes == df.dtypes
    assert sorted(result_df.collect(), key=repr) == sorted(expected, key=repr)
    return result_df


@pytest.mark.parametrize("keep", [True, False])
def test_small_id_set_is_broadcast(stored, ids, keep):
    result_df = assert_filtered(stored.select("text", "doc_id"), ids, keep)
    assert "Broadcast" in get_query_plan(result_df) and not shuffles_text_column(
        result_df
    )


@pytest.mark.parametrize("keep", [True, False])
def test_large_id_set_filters_parquet_source_without_shuffle(
    stored, ids, many_ids, keep
):
    derived_df = stored.filter("doc_id BETWEEN 0 AND 99").selectExpr(
        "text", "int(doc_id) AS doc_id"
    )
    for df in (stored, derived_df, stored.filter("false")):
        assert "Exchange" not in get_query_plan(assert_filtered(df, ids, keep))


@pytest.mark.parametrize("keep", [True, False])
def test_large_id_set_uses_shuffle_join_for_non_parquet_sources(
    scattered, ids, many_ids, tmp_path, keep
):
    in_memory_df = corpus(scattered, ROWS).select("text", "doc_id")
    in_memory_df.write.json(str(tmp_path / "lines"))
    for df in (in_memory_df, scattered.read.json(str(tmp_path / "lines"))):
        result_df = assert_filtered(df, ids, keep)
        assert "Broadcast" not in get_query_plan(result_df) and shuffles_text_column(
            result_df
        )


def test_missing_list_file_fails_job(stored, ids, many_ids, monkeypatch, tmp_path):
    monkeypatch.setattr(id_filter, "_store_lists", lambda *_: str(tmp_path))
    with pytest.raises(PythonException, match="FileNotFoundError"):
        filter_ids(stored, ids, keep=False).collect()


def test_deduplicate_keeps_max_text_per_id_without_broadcast(stored, many_ids):
    deduped_rows = deduplicate_by_key(stored, "doc_id", "text").collect()
    assert sorted((doc_id, text or "") for doc_id, text in deduped_rows) == list(
        deduplicate_by_id(ROWS).items()
    )


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.archived_pages]
)
def test_operators_return_same_rows_without_id_broadcast(spark, request, query):
    expected = sorted(query(spark, get_data_folder("sf0.01")).collect())
    request.getfixturevalue("many_ids")
    assert sorted(query(spark, get_data_folder("sf0.01")).collect()) == expected
