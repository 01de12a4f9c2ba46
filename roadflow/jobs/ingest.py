"""Ingest uploads: store each image, publish its event to the queue and write a receipt."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.domain import DEFAULT_BUCKET
from roadflow.operators.keys import spread
from roadflow.operators.uploads import (
    FAILED,
    PARTIAL_SUCCESS,
    SUCCESS,
    build_upload_events,
    lake_objects,
    queue_messages,
    receipts,
)
from roadflow.sources.lake import Landing
from roadflow.sources.table import Batch
from roadflow.streaming.run import StreamRun, cached


def write_images(uploads: DataFrame, landing: Landing, batch: Batch) -> None:
    """Write each upload's bytes and content type to the lake under its object key."""
    landing.lake.table.append(lake_objects(uploads), batch)


def write_events(uploads: DataFrame, landing: Landing, batch: Batch) -> None:
    """Publish one message per upload."""
    landing.queue.publish(
        queue_messages(uploads), f"{batch.writer}-{batch.number:012d}"
    )


def ingest_batch(
    requests: DataFrame, batch: Batch, landing: Landing, bucket: str = DEFAULT_BUCKET
) -> None:
    """Ingest one micro-batch of requests. Events are published only after their images are stored.

    Receipts record the status the batch reached and the cause of any failure. A retry skips
    completed steps, assigns the same ids and overwrites the earlier receipts.
    """
    uploads = build_upload_events(spread(requests, "request_id"), bucket)
    with cached(uploads.drop("image_data")) as events:
        if events.isEmpty():
            return
        status, cause = FAILED, None
        try:
            write_images(uploads, landing, batch)
            status = PARTIAL_SUCCESS
            write_events(events, landing, batch)
            status = SUCCESS
        except Exception as error:
            cause = str(error).partition("\n\tat ")[0]
            raise
        finally:
            completed_batch = batch if status == SUCCESS else None
            landing.receipts.upsert(
                receipts(events, F.lit(status), cause), completed_batch
            )


def ingest_uploads(
    requests: DataFrame, landing: Landing, run: StreamRun, bucket: str = DEFAULT_BUCKET
) -> None:
    """Ingest a stream of upload requests with exactly-once semantics across restarts."""
    landing.lake.table.create()
    landing.queue.create()
    run.consume(requests, partial(ingest_batch, landing=landing, bucket=bucket))
