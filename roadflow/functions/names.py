"""Expressions for ids, file names, object keys and URIs, and display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.domain import UNKNOWN_CAMERA
from roadflow.functions.times import to_calendar_date, format_timestamp

URI_SCHEME = "s3://"

# Frame label template for the image viewer: camera, location, upload time, total, congestion level.
FRAME_LABEL = "%s | %s | %s (Xe đếm được: %s, Ùn tắc: %s)"


def default_if_empty(column: str, default: Column | str) -> Column:
    """Replace null or empty strings with `default`. Whitespace does not count as empty."""
    return F.when(F.col(column) != "", F.col(column)).otherwise(default)


def request_camera_id() -> Column:
    """Return an upload request's `camera_id`, or `UNKNOWN_CAMERA` if it is null or empty."""
    return default_if_empty("camera_id", UNKNOWN_CAMERA)


def event_camera_id() -> Column:
    """Return an event's or detector result's `camera_id`, or `UNKNOWN_CAMERA` only if it is null."""
    return F.coalesce("camera_id", F.lit(UNKNOWN_CAMERA))


def deterministic_uuid(*parts: Column) -> Column:
    """Build a name-based UUID (version 8, SHA-256), so that task retries produce the same id."""
    digest = F.sha2(F.concat_ws("|", *parts), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )


def default_filename(image_id: Column | str) -> Column:
    """Build the default file name for an image uploaded without one."""
    return F.concat(F.lit("image_"), image_id, F.lit(".jpg"))


def frame_filename(camera_id: Column | str, timestamp: Column | str) -> Column:
    """Build the file name `<camera>_YYYYMMDD_HHMMSS.jpg`."""
    suffix = F.translate(format_timestamp(timestamp), " -:", "_")
    return F.concat(camera_id, F.lit("_"), suffix, F.lit(".jpg"))


def object_key(
    uploaded_at: Column | str, image_id: Column | str, filename: Column | str
) -> Column:
    """Build the object key `uploads/YYYY/MM/DD/<image_id>_<filename>`."""
    date_path = F.translate(to_calendar_date(uploaded_at).cast("string"), "-", "/")
    return F.concat(
        F.lit("uploads/"), date_path, F.lit("/"), image_id, F.lit("_"), filename
    )


def parse_upload_date(key: Column | str) -> Column:
    """Extract the date from an `object_key` as `YYYY-MM-DD`, or `undated` for any other key."""
    date_path = F.regexp_extract(key, r"^uploads/(\d{4}/\d\d/\d\d)/", 1)
    return F.when(date_path != "", F.translate(date_path, "/", "-")).otherwise(
        "undated"
    )


def object_uri(bucket: Column | str, key: Column | str) -> Column:
    """Build the URI `s3://<bucket>/<key>`."""
    return F.concat(F.lit(URI_SCHEME), bucket, F.lit("/"), key)


def parse_object_uri(uri: Column) -> dict[str, Column]:
    """Split a URI into `bucket` and `s3_key`; both are null if it is not an S3 object URI."""
    parts = F.split(F.substr(uri, F.lit(len(URI_SCHEME) + 1)), "/", 2)
    valid_parts = F.when(uri.startswith(URI_SCHEME) & (F.array_size(parts) == 2), parts)
    return {"bucket": F.get(valid_parts, 0), "s3_key": F.get(valid_parts, 1)}


def frame_label() -> Column:
    """Format `FRAME_LABEL` from the image catalog columns."""
    return F.format_string(
        FRAME_LABEL,
        "camera_id",
        "location",
        format_timestamp("uploaded_at"),
        "total_vehicles",
        "congestion_level",
    )
