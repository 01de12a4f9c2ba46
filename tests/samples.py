"""Builders for small test datasets. All values are synthetic."""

import json
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from roadflow import schemas
from roadflow.sources.inputs import StarSchema, create_local_dataframe
from tests.awkward_tables import VEHICLE_TYPE_NAMES

BASE_DATE = datetime(2026, 1, 5)
LOAD_TIME = datetime(2026, 1, 6)


def at(hours: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from `BASE_DATE`."""
    return BASE_DATE + timedelta(hours=hours, seconds=seconds)


def make_image(*class_ids: int) -> bytes:
    """Build a fake image that encodes the given object class IDs."""
    return b"\xff\xd8" + bytes(class_ids) + b"\xff\xd9"


def frame(event, camera, time, counts, level="Low", ms=10) -> list[tuple]:
    """Build the fact rows for one load of a frame. An integer `counts` is the number of cars."""
    counts = [counts, 0, 0, 0, 0] if isinstance(counts, int) else counts
    return [
        (event, time, camera, type_id, n, level, f"i-{event}", ms)
        for type_id, n in enumerate(counts, 1)
    ]


def make_facts_df(spark: SparkSession, *frames: list[tuple]) -> DataFrame:
    """Build a fact table from the rows of the given frames."""
    return create_local_dataframe(
        spark, [row for rows in frames for row in rows], schemas.FACTS
    )


def message(seq: int, event: str, **changes) -> tuple:
    """Build a queue message row that uses the event ID as the image's object key."""
    body = {
        "event_id": event,
        "image_id": f"i-{event}",
        "filename": f"{event}.jpg",
        "s3_uri": f"s3://b/{event}",
        "bucket": "b",
        "s3_key": event,
        "file_size_bytes": 5,
        "mime_type": "image/jpeg",
        "uploaded_at": at(9).isoformat(),
        "camera_id": "north",
        **changes,
    }
    return seq, at(9), json.dumps(body).encode()


def request(
    number: int, time: datetime, camera="c", image=b"ab", captured=None
) -> tuple:
    """Build an upload request row."""
    return number, time, None, image, None, None, camera, captured


def result(
    number: int, car_count: int, time=BASE_DATE, lead=0, error=None, confidence=0.9
) -> tuple:
    """Build a detector result for camera `c`, captured at `time` and scored `lead` seconds earlier."""
    boxes = [{"class_id": 2, "confidence": confidence}] * car_count
    scored_at = time - timedelta(seconds=lead)
    return number, f"e{number}", f"i-e{number}", "c", time, boxes, 1, error, scored_at


def make_lake_df(spark: SparkSession, **contents: bytes | None) -> DataFrame:
    """Build a DataFrame of lake objects, one per keyword argument (object key to content)."""
    rows = [
        (key, "b", content, "image/jpeg", BASE_DATE)
        for key, content in contents.items()
    ]
    return create_local_dataframe(spark, rows, schemas.LAKE_OBJECTS)


def make_cameras_df(spark: SparkSession, coordinates: dict[str, tuple]) -> DataFrame:
    """Build a camera dimension from a mapping of camera ID to coordinates."""
    rows = [
        (n, camera_id, f"{camera_id} road", *coordinates[camera_id], BASE_DATE)
        for n, camera_id in enumerate(coordinates)
    ]
    return create_local_dataframe(spark, rows, schemas.CAMERAS)


def make_small_star_schema(spark: SparkSession) -> StarSchema:
    """Build a star schema of six frames from one unregistered and two registered cameras, plus an idle camera."""
    facts = make_facts_df(
        spark,
        frame("e1", "north", at(8), [10, 28, 1, 1, 5], "High", 40),
        frame("e2", "north", at(12), [10, 28, 1, 1, 4], "Medium", 30),
        frame("e3", "north", at(12), [5, 8, 0, 0, 2], "Medium", 20),
        frame("e4", "south", at(21), [5, 8, 0, 0, 1], "Low", 20),
        frame("e5", "south", at(23), [0, 0, 0, 0, 0], "Low", 5),
        frame("e'6", "CAM-UNKNOWN", at(18), [20, 40, 2, 1, 7], "High", 45),
    )
    images = [
        (
            n,
            f"i-{event}",
            f"{event}.jpg",
            f"s3://b/{event}",
            100 + n,
            "image/jpeg",
            at(24, n),
        )
        for n, event in enumerate(["e1", "e2", "e3", "e4", "e5", "e'6"])
    ]
    return StarSchema(
        facts,
        create_local_dataframe(spark, images, schemas.IMAGES),
        make_cameras_df(
            spark, {"north": (1.5, 2.5), "south": (1.25, 2.5), "idle": (None, 2.5)}
        ),
        create_local_dataframe(
            spark, enumerate(VEHICLE_TYPE_NAMES), schemas.VEHICLE_TYPES
        ),
    )
