"""DuckDB SQL fragments shared by the reference SQL for the named queries."""

LOAD_TIME = "TIMESTAMP '2025-04-10 00:00:00'"

CAMERAS = """(
    SELECT * FROM dim_cameras
    QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY load_seq DESC) = 1
)"""

GEOLOCATED_CAMERAS = f"""(
    SELECT camera_id, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude FROM {CAMERAS}
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND NOT (latitude = 0 AND longitude = 0)
)"""

IMAGES = """(
    SELECT * FROM dim_images
    QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY load_seq DESC) = 1
)"""

VEHICLE_TYPES = "(SELECT DISTINCT * FROM dim_vehicles)"

TYPE_COUNTS = """(
    SELECT event_id, camera_id, captured_at, vehicle_type_id, max(vehicle_count) AS n
    FROM fact_traffic_flow GROUP BY ALL
)"""

FRAMES = f"""(
    SELECT event_id, camera_id, captured_at, sum(n)::BIGINT AS total FROM {TYPE_COUNTS} GROUP BY ALL
)"""

HOURLY_TRAFFIC = f"""(
    SELECT camera_id, date_trunc('hour', captured_at) AS hour_start, count(*) AS frames,
           sum(total)::BIGINT AS vehicles, sum(total)::DOUBLE / count(*) AS avg_total
    FROM {FRAMES} GROUP BY ALL
)"""

ROAD_USERS = """(
    VALUES (1, 'Car', 2), (2, 'Motorcycle', 3), (3, 'Bus', 5), (4, 'Truck', 7), (5, 'Pedestrian', 0)
) road_users (vehicle_type_id, vehicle_type_name, class_id)"""

CAMERA_ID_OR_UNKNOWN = "coalesce(nullif(camera_id, ''), 'CAM-UNKNOWN')"


def level(total: str) -> str:
    """Return SQL that maps a vehicle total to its congestion level."""
    return f"""CASE WHEN {total} >= 45 THEN 'High' WHEN {total} >= 15 THEN 'Medium'
                    WHEN {total} < 15 THEN 'Low' END"""


def round_half_even(value: str, scale: int) -> str:
    """Return SQL that rounds a double half to even; `scale` is a power of ten (100 = 2 places)."""
    return f"round_even(({value}) * {scale}, 0) / {scale}"


def parse_iso_time(text: str) -> str:
    """Return SQL that parses ISO 8601 text to a second-precision timestamp, or null if invalid."""
    time_pattern = r"[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?"
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d({time_pattern})?')
                      AND {text} NOT LIKE '0000%'
        THEN try_cast(regexp_extract({text}, '^.{{10}}(.\d\d:\d\d(:\d\d)?)?') AS TIMESTAMP) END"""


def image_classes(content: str) -> str:
    """Return SQL that extracts the class IDs from a synthetic image, or null if undecodable."""
    return f"""CASE WHEN hex({content}) LIKE 'FFD8%' AND hex({content}) LIKE '%FFD9' THEN
        [('0x' || b)::INT FOR b IN regexp_extract_all(hex({content}), '..') IF b < '50'] END"""


def count_classes(classes: str, target_class_ids: str = "0, 2, 3, 5, 7") -> str:
    """Return SQL that counts the entries of `classes` in `target_class_ids` (0 for a null list)."""
    return f"coalesce(len([c FOR c IN {classes} IF c IN ({target_class_ids})]), 0)::INT"


def class_count_columns(classes: str) -> str:
    """Return SQL for the five per-type count columns derived from a list of class IDs."""
    class_ids = {"car": 2, "motorcycle": 3, "bus": 5, "truck": 7, "pedestrian": 0}
    return ", ".join(
        f"{count_classes(classes, str(c))} AS {name}" for name, c in class_ids.items()
    )


def uri_part(uri: str, group_index: int) -> str:
    """Return SQL that extracts the bucket (1) or key (2) from an S3 URI, or null if invalid."""
    pattern = "'(?s)^s3://([^/]*)/(.*)'"
    return f"if(regexp_matches({uri}, {pattern}), regexp_extract({uri}, {pattern}, {group_index}), NULL)"


SCORED_LAKE = f"(SELECT *, {image_classes('content')} AS classes FROM lake_objects)"

RESULTS = f"""(
    SELECT * REPLACE (coalesce(camera_id, 'CAM-UNKNOWN') AS camera_id),
           {count_classes("classes")} AS total
    FROM (
        SELECT *, CASE WHEN error_text IS NULL THEN [b.class_id FOR b IN boxes] END AS classes
        FROM detector_results
    )
)"""

_REQUIRED_FIELDS = "event_id image_id filename s3_uri bucket s3_key file_size_bytes mime_type uploaded_at"
_ALL_FIELDS = f"{_REQUIRED_FIELDS} source camera_id capture_timestamp"
_FIELD_PROJECTIONS = ", ".join(
    f"document ->> '{name}' AS {name}" for name in _ALL_FIELDS.split()
)
_MISSING_FIELD_NAMES = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in _REQUIRED_FIELDS.split()
)

MESSAGES = rf"""(
    WITH texts AS (SELECT *, try(decode(body)) AS text FROM queue_messages),
    documents AS (
        SELECT *, CASE WHEN json_valid(text) THEN text ELSE 'null' END::JSON AS document FROM texts
    ),
    fields AS (
        SELECT *, {_FIELD_PROJECTIONS}, json_type(document, '$.file_size_bytes') AS size_type
        FROM documents
    ),
    typed AS (
        SELECT *, {parse_iso_time("uploaded_at")} AS upload_time,
               concat_ws(',', {_MISSING_FIELD_NAMES}) AS absent,
               CASE WHEN size_type = 'DOUBLE'
                    THEN try_cast(trunc(try_cast(file_size_bytes AS DOUBLE)) AS BIGINT)
                    WHEN size_type LIKE '%BIGINT' OR regexp_full_match(file_size_bytes, '\d+')
                    THEN try_cast(file_size_bytes AS BIGINT) END AS size
        FROM fields
    )
    SELECT *, CASE WHEN coalesce(octet_length(body), 0) = 0 THEN 'empty'
                   WHEN text IS NULL THEN 'not_utf8'
                   WHEN json_type(document) != 'OBJECT' THEN 'not_object'
                   WHEN absent != '' THEN 'missing_field'
                   WHEN size IS NULL THEN 'bad_size'
                   WHEN upload_time IS NULL THEN 'bad_upload_time' END AS reason
    FROM typed
)"""

EVENTS = f"""(
    SELECT delivery_seq, enqueued_at, event_id, image_id, filename, s3_uri, bucket, s3_key,
           size AS file_size_bytes, mime_type, source, upload_time AS uploaded_at,
           coalesce(camera_id, 'CAM-UNKNOWN') AS camera_id, capture_text,
           coalesce({parse_iso_time("capture_text")}, {LOAD_TIME}) AS captured_at,
           coalesce(hour({parse_iso_time("capture_text")}), 12)::INT AS capture_hour
    FROM (SELECT *, coalesce(capture_timestamp, uploaded_at) AS capture_text FROM {MESSAGES})
    WHERE reason IS NULL
)"""
