"""Encoding, decoding, validation and repair of JSON image upload events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.domain import DEFAULT_MIME_TYPE
from roadflow.functions.names import (
    default_filename,
    object_uri,
    parse_object_uri,
    event_camera_id,
)
from roadflow.functions.rules import broken_rules, first_failed_rule
from roadflow.functions.times import (
    capture_hour,
    format_iso_timestamp,
    parse_capture_time,
    parse_iso_time,
)
from roadflow.operators.dimensions import IMAGE_ATTRIBUTES
from roadflow.operators.keys import first_by_key, spread
from roadflow.operators.lake import ADDRESS_COLUMNS, get_image_sizes

# Event fields, in serialisation order.
EVENT_FIELDS = (
    "event_id",
    "image_id",
    "filename",
    "s3_uri",
    "bucket",
    "s3_key",
    "file_size_bytes",
    "mime_type",
    "source",
    "uploaded_at",
    "camera_id",
    "capture_timestamp",
)
OPTIONAL_FIELDS = ("source", "camera_id", "capture_timestamp")
REQUIRED_FIELDS = tuple(name for name in EVENT_FIELDS if name not in OPTIONAL_FIELDS)

# Rejection reasons for messages that parse as JSON objects but fail validation.
REPAIRABLE_REASONS = ("missing_field", "bad_size", "bad_upload_time")

# Parse the size as a variant to distinguish the number 12.9 from the string "12.9".
_JSON_SCHEMA = ", ".join(
    f"{name} {'variant' if name == 'file_size_bytes' else 'string'}"
    for name in (*EVENT_FIELDS, "_unparsed")
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}
# Exclude the double 2^63: it is out of range, but a cast would clamp it to the maximum bigint.
_NUMBER_OR_DIGITS_PATTERN = r'\A(?!9\.223372036854776E18)(?:-?\d|"\d+"\z)'


def encode_event() -> Column:
    """Serialise the `EVENT_FIELDS` columns as a JSON message body, omitting null fields."""
    return F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "true"}).cast(
        "binary"
    )


def _expand_struct_once(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. Using a generator stops filters from re-evaluating it."""
    return df.select("*", F.inline_outer(F.array(struct_col)))


def decode_event(messages: DataFrame) -> DataFrame:
    """Add the raw `EVENT_FIELDS`, the parsed `upload_time` and a rejection `reason` if invalid."""
    body_text = "try_validate_utf8(string(body))"
    parsed = F.from_json(F.expr(body_text), _JSON_SCHEMA, _STRICT_JSON_OPTIONS)
    null_checks = {name: F.isnull(name) for name in REQUIRED_FIELDS}
    null_checks["file_size_bytes"] |= F.is_variant_null("file_size_bytes")
    is_numeric = F.to_json("file_size_bytes").rlike(_NUMBER_OR_DIGITS_PATTERN)
    typed = _expand_struct_once(spread(messages, "delivery_seq"), parsed).withColumns(
        {
            "absent": F.array_join(broken_rules(null_checks), ","),
            "file_size_bytes": F.when(
                is_numeric, F.expr("try_cast(file_size_bytes AS bigint)")
            ),
            "upload_time": parse_iso_time("uploaded_at"),
        }
    )
    # A whitespace-only body parses to null without being flagged as a corrupt record.
    is_blank = f"event_id IS NULL AND NOT contains({body_text}, '{{')"
    rejection_rules = {
        "empty": F.expr("coalesce(octet_length(body), 0) = 0"),
        "not_utf8": F.expr(f"event_id IS NULL AND {body_text} IS NULL"),
        "not_object": F.expr(f"_unparsed IS NOT NULL OR ({is_blank})"),
        "missing_field": F.expr("absent != ''"),
        "bad_size": F.isnull("file_size_bytes"),
        "bad_upload_time": F.isnull("upload_time"),
    }
    validated = _expand_struct_once(
        typed, F.struct(first_failed_rule(rejection_rules).alias("reason"))
    )
    missing_fields = F.expr("if(reason = 'missing_field', absent, NULL)")
    return validated.withColumn("missing_fields", missing_fields).drop(
        "absent", "_unparsed"
    )


def reject_malformed(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded messages into valid events and dead letters.

    A missing camera id defaults to the unknown camera, and a missing capture time defaults to the
    upload time.
    """
    defaults = {
        "camera_id": event_camera_id(),
        "capture_timestamp": F.coalesce("capture_timestamp", "uploaded_at"),
    }
    valid = decoded.filter("reason IS NULL").drop("body", "reason", "missing_fields")
    rejected = decoded.filter("reason IS NOT NULL").select(*schemas.DEAD_LETTERS.names)
    return valid.withColumns(defaults), rejected


def get_valid_events(messages: DataFrame) -> DataFrame:
    """Decode `messages` and return the valid events, with their timestamps still as strings."""
    return reject_malformed(decode_event(messages))[0]


def to_work_items(events: DataFrame, load_time: datetime) -> DataFrame:
    """Convert valid events to typed work items. A malformed capture time becomes `load_time`."""
    return events.select(
        "delivery_seq",
        *EVENT_FIELDS[: EVENT_FIELDS.index("uploaded_at")],
        F.col("upload_time").alias("uploaded_at"),
        "camera_id",
        parse_capture_time("capture_timestamp", load_time).alias("captured_at"),
        capture_hour("capture_timestamp").alias("capture_hour"),
    )


def dedupe_images(items: DataFrame) -> DataFrame:
    """Deduplicate work items by `image_id`, keeping the first delivery."""
    return first_by_key(items, "image_id", "delivery_seq")


def dim_image_rows(items: DataFrame) -> DataFrame:
    """Build the image dimension rows for a batch of work items."""
    images = items.select("image_id", *IMAGE_ATTRIBUTES, "delivery_seq")
    return dedupe_images(images).drop("delivery_seq")


def repair_events(rejected: DataFrame, lake: DataFrame) -> DataFrame:
    """Repair rejected events using their other fields and the lake; `repaired` flags success.

    Missing ids are never generated. `rejected` should be cached or materialised.
    """
    parsed_uri = parse_object_uri(F.col("s3_uri"))
    with_address = rejected.withColumns(
        {name: F.coalesce(name, parsed_uri[name]) for name in ADDRESS_COLUMNS}
    )
    missing_size = with_address.filter("file_size_bytes IS NULL")
    sizes = get_image_sizes(missing_size, lake, "stored_bytes")
    valid_uploaded_at = F.when(F.isnotnull("upload_time"), F.col("uploaded_at"))
    filled = with_address.join(sizes, ADDRESS_COLUMNS, "left").withColumns(
        {
            "s3_uri": F.coalesce("s3_uri", object_uri("bucket", "s3_key")),
            "filename": F.coalesce("filename", default_filename("image_id")),
            "mime_type": F.coalesce("mime_type", F.lit(DEFAULT_MIME_TYPE)),
            "file_size_bytes": F.coalesce("file_size_bytes", "stored_bytes"),
            "uploaded_at": F.coalesce(
                valid_uploaded_at, format_iso_timestamp("enqueued_at")
            ),
        }
    )
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS)
    return filled.selectExpr(
        "delivery_seq", "enqueued_at", *EVENT_FIELDS, f"{is_complete} repaired"
    )
