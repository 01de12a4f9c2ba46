"""Compare each named query with its reference SQL on generated, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from roadflow.plans.catalog import named_queries
from tests.support import assert_matches_sql

QUERIES = named_queries()

# SQL statements that are not named after their query, and the columns that they omit.
SQL_STATEMENTS = {
    "upload_receipts": ("UPLOAD_RECEIPT_STATUSES", "message"),
    "detect_objects": ("DETECTED_CLASSES", "inference_time_ms"),
    "process_queue": ("LOADED_FACTS", "inference_time_ms"),
    "requeue_stored_uploads": ("REQUEUED_EVENTS", "event_id"),
    "export_frame_pictures": ("EXPORTED_PICTURES", "file_name"),
    "approx_inference_percentiles": ("INFERENCE_PERCENTILES",),
}
# These cannot be expressed in SQL; other modules test them by brute force or on held-out rows.
QUERIES_WITHOUT_SQL = {
    "ingest_uploads",
    "process_queue_without_model",
    "approx_distinct_frames",
    *[name for name, query in QUERIES.items() if query.__module__.endswith(".models")],
}
ORDERED_QUERIES = {
    "vehicle_summary",
    "congestion_distribution",
    "traffic_time_series",
    "image_catalog",
    "latest_images",
    "latest_flow",
    "frame_drilldown",
    "uploads_to_summary",
}


def compare(session, name, folder):
    query = QUERIES[name]
    statement_name, *excluded_columns = SQL_STATEMENTS.get(name, (name.upper(),))
    sql = getattr(importlib.import_module(f"{query.__module__}_sql"), statement_name)
    assert_matches_sql(
        query(session, folder).drop(*excluded_columns),
        sql,
        folder,
        name in ORDERED_QUERIES,
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, scattered, folders):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare,
            scattered if case["tables"] == "awkward" else spark,
            case["name"],
            folders[case["tables"]],
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) - QUERIES_WITHOUT_SQL))
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
