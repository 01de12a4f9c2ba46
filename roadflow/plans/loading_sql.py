"""DuckDB reference SQL for the queue loading and object detection queries."""

from roadflow.plans.common_sql import (
    EVENTS,
    IMAGES,
    MESSAGES,
    RESULTS,
    ROAD_USERS,
    SCORED_LAKE,
    TYPE_COUNTS,
    VEHICLE_TYPES,
    count_classes,
    class_count_columns,
    level,
    uri_part,
)

_SCORED_EVENTS = f"""(
    SELECT *, {count_classes("classes")} AS total
    FROM {EVENTS} LEFT JOIN {SCORED_LAKE} USING (bucket, s3_key)
)"""

DECODE_EVENTS = f"SELECT * EXCLUDE (enqueued_at, capture_text) FROM {EVENTS}"

DEAD_LETTER_MESSAGES = f"""
SELECT delivery_seq, enqueued_at, reason,
       if(reason = 'missing_field', absent, NULL) AS missing_fields,
       coalesce(octet_length(body), 0) AS body_bytes
FROM {MESSAGES} WHERE reason IS NOT NULL
"""

REPLAY_DEAD_LETTERS = f"""
WITH addressed AS (
    SELECT * REPLACE (coalesce(bucket, {uri_part("s3_uri", 1)}) AS bucket,
                      coalesce(s3_key, {uri_part("s3_uri", 2)}) AS s3_key)
    FROM {MESSAGES} WHERE reason IN ('missing_field', 'bad_size', 'bad_upload_time')
),
mended AS (
    SELECT delivery_seq, event_id, image_id,
           coalesce(filename, 'image_' || image_id || '.jpg') AS filename,
           coalesce(s3_uri, 's3://' || bucket || '/' || s3_key) AS s3_uri, bucket, s3_key,
           coalesce(size, octet_length(content)) AS file_size_bytes,
           coalesce(mime_type, 'image/jpeg') AS mime_type,
           coalesce(upload_time, date_trunc('second', enqueued_at)) AS uploaded_at
    FROM addressed LEFT JOIN lake_objects USING (bucket, s3_key)
)
SELECT *, if(event_id || image_id || s3_uri || bucket || s3_key || file_size_bytes IS NULL,
             'parked', 'replayed') AS outcome
FROM mended
"""

# Excludes inference time because it is measured at runtime.
DETECTED_CLASSES = f"""
SELECT bucket, s3_key, classes AS class_ids,
       CASE WHEN content IS NULL THEN 'unreadable' WHEN classes IS NULL THEN 'undecodable' END
           AS failure
FROM {SCORED_LAKE}
"""

COUNT_DETECTIONS = f"""
SELECT result_seq, event_id, camera_id, {class_count_columns("classes")}, total AS total_vehicles,
       {level("total")} AS congestion_level, error_text IS NOT NULL AS failed
FROM {RESULTS}
"""

FACT_ROWS = f"""
SELECT event_id, coalesce(captured_at, scored_at) AS captured_at, camera_id,
       vehicle_type_id::BIGINT AS vehicle_type_id, {count_classes("classes", "class_id")} vehicle_count,
       {level("total")} AS congestion_level, image_id, inference_time_ms,
       result_seq AS delivery_seq, if(error_text IS NULL, 'measured', 'failed') AS count_source,
       error_text AS failure
FROM {RESULTS}, {ROAD_USERS}
"""

DIM_IMAGE_ROWS = f"""
SELECT image_id, filename, s3_uri, file_size_bytes, mime_type, uploaded_at FROM {EVENTS}
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY delivery_seq) = 1
"""

CONFIDENCE_THRESHOLD_SWEEP = f"""
WITH firsts AS (
    SELECT * FROM {RESULTS} WHERE error_text IS NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY result_seq) = 1
),
passing AS (
    SELECT *, [b.class_id FOR b IN boxes
               IF NOT isnan(b.confidence) AND b.confidence >= threshold_pct / 100] AS passed
    FROM firsts, (VALUES (25), (50), (75)) thresholds (threshold_pct)
)
SELECT camera_id, threshold_pct, count(*) AS frames, sum(kept)::BIGINT AS kept_vehicles,
       sum(total - kept)::BIGINT AS dropped_vehicles,
       count(*) FILTER ({level("kept")} != {level("total")}) AS relabelled_frames
FROM (SELECT *, {count_classes("passed")} AS kept FROM passing) GROUP BY ALL
"""

CALIBRATE_COUNTS = f"""
SELECT *, {level("calibrated_total")} AS calibrated_level FROM (
    SELECT event_id, camera_id, captured_at, sum(n)::BIGINT AS raw_total,
           sum(if(factor_pct IS NULL, n,
                  greatest(0, floor(n::BIGINT * factor_pct / 100) + count_delta)))::BIGINT
               AS calibrated_total
    FROM {TYPE_COUNTS} LEFT JOIN {VEHICLE_TYPES} USING (vehicle_type_id)
    LEFT JOIN calibration_rules USING (camera_id, vehicle_type_name)
    GROUP BY ALL
)
"""

LOAD_IMAGE_DIMENSION = f"""
WITH batch AS ({DIM_IMAGE_ROWS})
SELECT *, if(image_id IN (SELECT image_id FROM dim_images), 'replaced', 'inserted') AS outcome
FROM batch
UNION ALL
SELECT * EXCLUDE (load_seq), 'kept' FROM {IMAGES} WHERE image_id NOT IN (SELECT image_id FROM batch)
"""

# Excludes inference time because it is measured at runtime.
LOADED_FACTS = f"""
SELECT delivery_seq, event_id, captured_at, camera_id, vehicle_type_id::BIGINT AS vehicle_type_id,
       {count_classes("classes", "class_id")} AS vehicle_count, {level("total")} AS congestion_level,
       image_id
FROM {_SCORED_EVENTS}, {ROAD_USERS}
"""

RESUME_QUEUE_LOAD = f"""
SELECT camera_id, captured_at::DATE AS capture_date, 5 * count(*) AS fact_rows,
       count(DISTINCT event_id) AS distinct_events, sum(total)::BIGINT AS total_vehicles
FROM {_SCORED_EVENTS} GROUP BY ALL
"""

MERGE_NEW_EVENTS = f"""
SELECT delivery_seq, event_id, outcome,
       if(outcome = 'loaded', total::BIGINT, NULL) AS total_vehicles
FROM (
    SELECT *, CASE WHEN event_id IN (SELECT event_id FROM fact_traffic_flow) THEN 'already_stored'
                   WHEN delivery_seq = min(delivery_seq) OVER (PARTITION BY event_id) THEN 'loaded'
                   ELSE 'repeat' END AS outcome
    FROM {_SCORED_EVENTS}
)
"""
