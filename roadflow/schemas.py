"""Explicit schemas for the input and warehouse tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BYTES = BinaryType()
FLAG = BooleanType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()


def record(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


UPLOAD_REQUESTS = record(
    request_id=LONG,
    received_at=TIME,
    filename=TEXT,
    image_data=BYTES,
    source=TEXT,
    mime_type=TEXT,
    camera_id=TEXT,
    capture_timestamp=TEXT,
)
UPLOAD_LOG = record(
    request_id=LONG,
    stage=TEXT,
    succeeded=FLAG,
    image_id=TEXT,
    error_text=TEXT,
    logged_at=TIME,
)
RECEIPTS = record(
    load_seq=LONG,
    request_id=LONG,
    image_id=TEXT,
    s3_uri=TEXT,
    status=TEXT,
    message=TEXT,
)
LAKE_OBJECTS = record(
    s3_key=TEXT, bucket=TEXT, content=BYTES, content_type=TEXT, stored_at=TIME
)

QUEUE_MESSAGES = record(delivery_seq=LONG, enqueued_at=TIME, body=BYTES)
DEAD_LETTERS = record(
    delivery_seq=LONG, enqueued_at=TIME, reason=TEXT, missing_fields=TEXT, body=BYTES
)
DELIVERIES = record(delivery_seq=LONG, event_id=TEXT, outcome=TEXT)
DETECTOR_RESULTS = record(
    result_seq=LONG,
    event_id=TEXT,
    image_id=TEXT,
    camera_id=TEXT,
    captured_at=TIME,
    boxes=ArrayType(record(class_id=INT, confidence=FLOAT)),
    inference_time_ms=LONG,
    error_text=TEXT,
    scored_at=TIME,
)

CAMERA_UPDATES = record(
    update_seq=LONG, camera_id=TEXT, location=TEXT, latitude=FLOAT, longitude=FLOAT
)
CALIBRATION_RULES = record(
    camera_id=TEXT, vehicle_type_name=TEXT, factor_pct=INT, count_delta=INT
)

CAMERAS = record(
    load_seq=LONG,
    camera_id=TEXT,
    location=TEXT,
    latitude=FLOAT,
    longitude=FLOAT,
    created_at=TIME,
)
VEHICLE_TYPES = record(vehicle_type_id=LONG, vehicle_type_name=TEXT)
IMAGES = record(
    load_seq=LONG,
    image_id=TEXT,
    filename=TEXT,
    s3_uri=TEXT,
    file_size_bytes=LONG,
    mime_type=TEXT,
    uploaded_at=TIME,
)
FACTS = record(
    event_id=TEXT,
    captured_at=TIME,
    camera_id=TEXT,
    vehicle_type_id=LONG,
    vehicle_count=INT,
    congestion_level=TEXT,
    image_id=TEXT,
    inference_time_ms=LONG,
)

# Stored facts add lineage columns: the source message, whether the counts were measured, imputed
# or zeroed after a failure, and the failure cause. All three are null for imported rows.
STORED_FACTS = StructType(
    [*FACTS, *record(delivery_seq=LONG, count_source=TEXT, failure=TEXT)]
)
