"""Tests for upload ingestion: default values, ID generation and crash recovery at each step."""

import json
from unittest import mock
from uuid import UUID

import pytest

from roadflow import schemas
from roadflow.detectors.stand_in import stand_in_detector
from roadflow.jobs.end_to_end import uploads_to_summary
from roadflow.jobs.ingest import ingest_uploads
from roadflow.operators.counting import make_counter_with_fallback
from roadflow.operators.events import EVENT_FIELDS
from roadflow.operators.keys import latest_by_key
from roadflow.plans import ingestion
from roadflow.sources.inputs import Tables, stream_parquet
from roadflow.sources.lake import Landing
from roadflow.sources.queue import Queue
from tests.awkward_tables import write_rows
from tests.samples import LOAD_TIME, at, make_cameras_df, make_image
from tests.support import assert_rows_equal, failing_write

REQUESTS = [
    (
        1,
        at(8),
        "a.jpg",
        make_image(2, 2, 3),
        "pole",
        "image/png",
        "north",
        "2026-01-05T07:59:00",
    ),
    (
        2,
        at(8),
        "a.jpg",
        make_image(2, 2, 3),
        "pole",
        "image/png",
        "north",
        "2026-01-05T07:59:00",
    ),
    (3, at(32, 0.5), "", None, None, "", "", None),
]


@pytest.fixture
def requests(spark, tmp_path):
    write_rows(tmp_path / "requests" / "0.parquet", schemas.UPLOAD_REQUESTS, REQUESTS)
    return stream_parquet(spark, str(tmp_path / "requests"), schemas.UPLOAD_REQUESTS)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_creates_one_event_per_request_with_defaults_applied(spark, folders, tables):
    requests_by_id = {
        row.request_id: row
        for row in Tables(spark, folders[tables]).upload_requests.collect()
    }
    events = ingestion.ingest_uploads(spark, folders[tables]).collect()
    assert sorted(event.request_id for event in events) == sorted(requests_by_id)
    assert len(
        {UUID(uuid_str) for e in events for uuid_str in (e.event_id, e.image_id)}
    ) == 2 * len(requests_by_id)
    for event in events:
        request = requests_by_id[event.request_id]
        filename = request.filename or f"image_{event.image_id}.jpg"
        key = f"uploads/{request.received_at:%Y/%m/%d}/{event.image_id}_{filename}"
        assert event[3:] == (
            filename,
            f"s3://raw-images/{key}",
            "raw-images",
            key,
            len(request.image_data or b""),
            request.mime_type or "image/jpeg",
            request.source or "grpc_client",
            request.received_at.isoformat(),
            request.camera_id or "CAM-UNKNOWN",
            request.capture_timestamp or request.received_at.isoformat(),
        )


def test_recovers_from_crashes_with_stable_ids_and_accurate_receipts(
    spark, tmp_path, requests, run
):
    landing = Landing.under(spark, str(tmp_path))
    landing.lake.table.create()

    def get_latest_receipts():
        return latest_by_key(landing.receipts.read(), "request_id").collect()

    with failing_write("lake"):
        ingest_uploads(requests, landing, run, "frames")
    assert {
        (row.status, row.image_id, row.s3_uri) for row in get_latest_receipts()
    } == {("FAILED", "", "")}
    assert landing.queue.read().isEmpty()

    with mock.patch.object(Queue, "publish", side_effect=OSError("no queue")):
        with pytest.raises(Exception, match="no queue"):
            ingest_uploads(requests, landing, run, "frames")
    assert {row.status for row in get_latest_receipts()} == {"PARTIAL_SUCCESS"}
    assert all(row.message.endswith("no queue") for row in get_latest_receipts())

    for _ in range(2):
        ingest_uploads(requests, landing, run, "frames")
    bodies = [json.loads(row.body) for row in landing.queue.read().collect()]
    objects = landing.lake.read().collect()
    assert {row.status for row in get_latest_receipts()} == {"SUCCESS"}
    assert all(tuple(body) == EVENT_FIELDS for body in bodies)
    assert (
        sorted(body["s3_uri"] for body in bodies)
        == sorted(row.s3_uri for row in get_latest_receipts())
        == sorted(f"s3://frames/{row.s3_key}" for row in objects)
    )
    assert_rows_equal(
        [(row.content, row.content_type) for row in objects],
        [*[(make_image(2, 2, 3), "image/png")] * 2, (b"", "image/jpeg")],
    )


def test_end_to_end_pipeline_loads_each_request_exactly_once(spark, tmp_path, requests):
    cameras = make_cameras_df(spark, {"north": (1.0, 2.0)})
    counter = make_counter_with_fallback(stand_in_detector)

    def run_and_get_car_summary():
        return uploads_to_summary(
            requests, cameras, str(tmp_path), counter, LOAD_TIME
        ).first()

    with failing_write("receipts"):
        run_and_get_car_summary()
    assert run_and_get_car_summary() == ("north", "north road", "Car", 4, 2.0)
    new_request = (4, at(9), None, make_image(2), None, None, "north", None)
    write_rows(
        tmp_path / "requests" / "1.parquet", schemas.UPLOAD_REQUESTS, [new_request]
    )
    assert run_and_get_car_summary() == ("north", "north road", "Car", 5, 1.67)
