"""Batch inference over stored images and post-processing of the detected bounding boxes."""

import logging
import time
from array import array
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.detectors import DetectorFactory
from roadflow.domain import COUNT_COLUMNS, ROAD_USERS
from roadflow.functions.names import event_camera_id
from roadflow.functions.traffic import (
    congestion_level,
    frame_total,
    count_detected_classes,
)
from roadflow.operators.keys import first_by_key
from roadflow.sources.files import read_file, ship_library

_DETECTIONS_SCHEMA = "bucket string, s3_key string, class_ids array<int>, failure string, inference_time_ms bigint"


def _read_file(path: str | None) -> tuple[bytes | None, str | None]:
    """Return `(content, None)`, or `(None, failure)` if the file cannot be read."""
    try:
        return (read_file(path), None) if path else (None, "missing")
    except (FileNotFoundError, NotADirectoryError):
        return None, "missing"
    except OSError:
        return None, "unreadable"


def detect_objects(objects: DataFrame, make_detector: DetectorFactory) -> DataFrame:
    """Run a detector over lake objects, in the same tasks that read them.

    `failure` is `unreadable` if an object has no content, `undecodable` if the detector cannot
    decode it and `detector_error` if the detector raises. Failures are isolated per image. Objects
    may have a `path` instead of `content`, in which case `inference_time_ms` includes the time to
    read the file and `failure` is `missing` if it does not exist.
    """
    input_col = "content" if "content" in objects.columns else "path"

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detector = None

        def detect(value: bytes | str | None) -> tuple[list[int] | None, str | None]:
            content, failure = (
                _read_file(value) if input_col == "path" else (value, "unreadable")
            )
            if content is None:
                return None, failure
            try:
                if (detected_ids := detector(content)) is None:
                    return None, "undecodable"
                # Validate class ids with a typed array here, so bad output fails only this image.
                return array("i", iter(detected_ids)).tolist(), None
            except Exception:
                logging.getLogger("roadflow").exception(
                    "the detector failed on an image"
                )
                return None, "detector_error"

        for batch in batches:
            detector = make_detector() if detector is None else detector
            class_ids, failures, durations_ms = [], [], []
            for value in batch[input_col]:
                start_time = time.perf_counter()
                detected_ids, failure = detect(value.as_py())
                class_ids.append(detected_ids)
                failures.append(failure)
                durations_ms.append(int((time.perf_counter() - start_time) * 1000))
            yield pa.record_batch(
                {
                    "bucket": batch["bucket"],
                    "s3_key": batch["s3_key"],
                    "class_ids": pa.array(class_ids, pa.list_(pa.int32())),
                    "failure": pa.array(failures, pa.string()),
                    "inference_time_ms": pa.array(durations_ms, pa.int64()),
                }
            )

    ship_library(objects.sparkSession)
    return objects.select("bucket", "s3_key", input_col).mapInArrow(
        score_batches, _DETECTIONS_SCHEMA
    )


def fetch_failures(objects: DataFrame) -> DataFrame:
    """Return each object's bucket, key and read `failure` (null if the object is readable)."""
    if "content" in objects.columns:
        checked = objects.withColumn(
            "failure", F.when(F.isnull("content"), "unreadable")
        )
    else:
        checked = detect_objects(objects, lambda: lambda content: [])
    return checked.select("bucket", "s3_key", "failure")


def get_detector_load_error(
    spark: SparkSession, make_detector: DetectorFactory
) -> str | None:
    """Return the error raised when loading the detector, or None if it loads.

    The check runs in a task because the detector's files and packages must be on the executors.
    """

    def try_load_detector(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            try:
                make_detector()
            except Exception as error:
                yield pa.record_batch({"error": [repr(error)]})

    ship_library(spark)
    errors = (
        spark.range(1, numPartitions=1)
        .mapInArrow(try_load_detector, "error string")
        .collect()
    )
    return errors[0].error if errors else None


def with_congestion(frames: DataFrame) -> DataFrame:
    """Add `total_vehicles` and `congestion_level` to rows that have the five count columns."""
    with_total = frames.withColumn("total_vehicles", frame_total())
    return with_total.withColumn(
        "congestion_level", congestion_level(F.col("total_vehicles"))
    )


def count_detections(results: DataFrame) -> DataFrame:
    """Replace each detector result's boxes with five counts, their total and a congestion level.

    A `failed` result gets zero counts, even if it contains boxes.
    """
    prepared = results.withColumns(
        {
            "camera_id": event_camera_id(),
            "failed": F.isnotnull("error_text"),
            "class_ids": F.expr("if(error_text IS NULL, boxes.class_id, NULL)"),
        }
    )
    with_counts = prepared.withColumns(count_detected_classes("class_ids"))
    return with_congestion(with_counts).drop("boxes", "class_ids")


def select_detection_counts(results: DataFrame) -> DataFrame:
    """Apply `count_detections` and select only the identifier, count and status columns."""
    return count_detections(results).select(
        "result_seq",
        "event_id",
        "camera_id",
        *COUNT_COLUMNS,
        "total_vehicles",
        "congestion_level",
        "failed",
    )


def to_scored_frames(results: DataFrame) -> DataFrame:
    """Convert detector results to frames with counts. `captured_at` defaults to `scored_at`."""
    return count_detections(results).withColumns(
        {
            "captured_at": F.coalesce("captured_at", "scored_at"),
            "delivery_seq": F.col("result_seq"),
            "count_source": F.expr("if(failed, 'failed', 'measured')"),
            "failure": F.col("error_text"),
        }
    )


def confidence_threshold_sweep(
    results: DataFrame, thresholds_pct: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Measure how each confidence threshold changes a camera's counts and congestion labels."""
    class_ids = [road_user.class_id for road_user in ROAD_USERS]
    confidences = F.filter("boxes", lambda box: box["class_id"].isin(class_ids))[
        "confidence"
    ]

    def count_at_threshold(pct: int) -> Column:
        passing = F.filter(
            "confidences", lambda value: ~F.isnan(value) & (value >= pct / 100)
        )
        return F.struct(
            F.lit(pct).alias("threshold_pct"), F.size(passing).alias("kept")
        )

    totals = (
        results.filter("error_text IS NULL")
        .withColumn("confidences", F.coalesce(confidences, F.array()))
        .select(
            "event_id",
            "result_seq",
            event_camera_id().alias("camera_id"),
            F.size("confidences").alias("total"),
            F.array(*[count_at_threshold(pct) for pct in thresholds_pct]).alias(
                "sweep"
            ),
        )
    )
    kept_count = F.col("kept")
    total_count = F.col("total")
    is_relabelled = congestion_level(kept_count) != congestion_level(total_count)
    return (
        first_by_key(totals, "event_id", "result_seq")
        .select("camera_id", "total", F.inline("sweep"))
        .groupBy("camera_id", "threshold_pct")
        .agg(
            F.count("*").alias("frames"),
            F.sum(kept_count).alias("kept_vehicles"),
            F.sum(total_count - kept_count).alias("dropped_vehicles"),
            F.count_if(is_relabelled).alias("relabelled_frames"),
        )
    )
