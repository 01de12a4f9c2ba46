"""DuckDB reference SQL for the upload ingestion queries."""

from roadflow.plans.common_sql import (
    CAMERAS,
    ROAD_USERS,
    CAMERA_ID_OR_UNKNOWN,
    count_classes,
    round_half_even,
    image_classes,
    parse_iso_time,
)

STREAM_INGEST_UPLOADS = f"""
SELECT received_at::DATE AS upload_date, {CAMERA_ID_OR_UNKNOWN} AS camera_id,
       coalesce(nullif(source, ''), 'grpc_client') AS source, count(*) AS stored_objects,
       count(*) AS published_events,
       sum(coalesce(octet_length(image_data), 0))::BIGINT AS stored_bytes
FROM upload_requests GROUP BY ALL
"""

# Excludes the receipt message because it is free text.
UPLOAD_RECEIPT_STATUSES = """
SELECT request_id, coalesce(image_id, '') AS image_id,
       coalesce('s3://raw-images/uploads/' || strftime(received_at, '%Y/%m/%d/') || image_id || '_'
                || coalesce(nullif(filename, ''), 'image_' || image_id || '.jpg'), '') AS s3_uri,
       CASE WHEN image_id IS NULL THEN 'FAILED'
            WHEN request_id IN (
                SELECT request_id FROM upload_log WHERE succeeded AND stage = 'publish'
            ) THEN 'SUCCESS' ELSE 'PARTIAL_SUCCESS' END AS status
FROM upload_requests LEFT JOIN (
    SELECT request_id, min(image_id) AS image_id FROM upload_log
    WHERE succeeded AND stage = 'store' GROUP BY ALL
) USING (request_id)
"""

# Excludes the new event ID because it is a hash.
REQUEUED_EVENTS = f"""
WITH stranded AS (
    SELECT * REPLACE (coalesce(nullif(filename, ''), 'image_' || image_id || '.jpg') AS filename),
           replace(strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS uploaded_at,
           strftime(received_at, 'uploads/%Y/%m/%d/') || image_id || '_' AS key_start
    FROM upload_requests JOIN (
        SELECT request_id, min(image_id) FILTER (stage = 'store') AS image_id FROM upload_log
        WHERE succeeded GROUP BY request_id
        HAVING bool_or(stage = 'store') AND NOT bool_or(stage = 'publish')
    ) USING (request_id)
)
SELECT request_id, image_id, filename, 's3://raw-images/' || key_start || filename AS s3_uri,
       'raw-images' AS bucket, key_start || filename AS s3_key,
       coalesce(octet_length(image_data), 0) AS file_size_bytes,
       coalesce(nullif(mime_type, ''), 'image/jpeg') AS mime_type,
       coalesce(nullif(source, ''), 'grpc_client') AS source, uploaded_at,
       {CAMERA_ID_OR_UNKNOWN} AS camera_id,
       coalesce(nullif(capture_timestamp, ''), uploaded_at) AS capture_timestamp
FROM stranded
"""

STANDARD_FRAME_FILENAMES = f"""
SELECT request_id, {CAMERA_ID_OR_UNKNOWN} || strftime(taken, '_%Y%m%d_%H%M%S.jpg') AS standard_name,
       coalesce(filename = standard_name, false) AS is_standard
FROM (
    SELECT *, if(coalesce(capture_timestamp, '') = '', received_at, {parse_iso_time("capture_timestamp")})
              AS taken
    FROM upload_requests
)
"""

RESENT_UPLOADS = f"""
SELECT min(request_id) AS first_request_id, camera AS camera_id, count(*) AS uploads,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       octet_length(image_data) * (count(*) - 1) AS surplus_bytes
FROM (SELECT *, {CAMERA_ID_OR_UNKNOWN} AS camera FROM upload_requests)
WHERE octet_length(image_data) > 0
GROUP BY camera, coalesce(capture_timestamp, ''), image_data HAVING count(*) > 1
"""

UPLOADS_TO_SUMMARY = f"""
WITH counted AS (
    SELECT camera_id, vehicle_type_name, {count_classes("classes", "class_id")} AS n
    FROM (
        SELECT {CAMERA_ID_OR_UNKNOWN} AS camera_id, {image_classes("image_data")} AS classes
        FROM upload_requests
    ), {ROAD_USERS}
)
SELECT camera_id, location, vehicle_type_name, sum(n)::BIGINT AS total_count,
       {round_half_even("sum(n)::DOUBLE / count(*)", 100)} AS avg_count_per_frame
FROM counted JOIN {CAMERAS} USING (camera_id)
GROUP BY ALL ORDER BY camera_id, total_count DESC, vehicle_type_name
"""
