"""Record failure causes for lost frames, and requeue uploads stored but never published."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.detectors import DetectorFactory
from roadflow.domain import DEFAULT_BUCKET
from roadflow.operators import failures, uploads
from roadflow.operators.counting import count_work_items
from roadflow.operators.events import get_valid_events
from roadflow.operators.lake import ADDRESS_COLUMNS
from roadflow.sources.inputs import Tables
from roadflow.sources.queue import Queue
from roadflow.sources.scratch import materialize
from roadflow.sources.table import Dimension
from roadflow.sources.warehouse import Warehouse

_REQUEUE_PREFIX = "requeue-"


def record_failure_causes(
    warehouse: Warehouse, tables: Tables, make_detector: DetectorFactory
) -> DataFrame:
    """Merge deduplicated failures from all stages into `failure_causes`, and return that table.

    Receipts for uploads that are not yet queued are written to `failed_receipts` with their cause.
    """
    events = get_valid_events(tables.queue_messages)
    events = events.select(
        "delivery_seq", "enqueued_at", "image_id", "camera_id", *ADDRESS_COLUMNS
    )
    counted = count_work_items(
        materialize(events, "events"), tables.lake_objects, make_detector
    )
    all_failures = (
        failures.get_upload_failures(tables.upload_log, tables.upload_requests)
        .union(failures.get_load_failures(counted))
        .union(failures.get_detection_failures(tables.detector_results))
    )
    causes = warehouse.table("failure_causes")
    causes.merge(all_failures, failures.first_occurrences)
    receipts = uploads.upload_receipts(tables.upload_requests, tables.upload_log)
    warehouse.save(
        "failed_receipts", receipts.filter(F.col("status") != uploads.SUCCESS)
    )
    return causes.read()


def requeue_stored_uploads(
    requests: DataFrame,
    upload_log: DataFrame,
    queue: Queue,
    receipts: Dimension,
    bucket: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Publish the events that the server failed to enqueue, then mark their receipts successful.

    Returns all messages that this job has ever published. Progress is derived from the queue and the
    receipts themselves, so the job is idempotent and can resume after a crash at any point.
    """
    unqueued = materialize(
        uploads.unqueued_uploads(requests, upload_log, bucket), "unqueued"
    )
    messages = uploads.queue_messages(unqueued)
    pending = messages.join(
        queue.read(named=_REQUEUE_PREFIX), ["delivery_seq", "enqueued_at"], "left_anti"
    )
    if not pending.isEmpty():
        queue.publish(pending, f"{_REQUEUE_PREFIX}{uuid4().hex}")
    confirmed = receipts.read().filter(F.col("status") == uploads.SUCCESS)
    unconfirmed = unqueued.join(confirmed, "request_id", "left_anti")
    if not unconfirmed.isEmpty():
        receipts.upsert(uploads.receipts(unconfirmed, F.lit(uploads.SUCCESS)))
    return queue.read(named=_REQUEUE_PREFIX)
