"""DuckDB reference SQL for the warehouse maintenance and rollup queries."""

from roadflow.plans.common_sql import (
    CAMERAS,
    FRAMES,
    HOURLY_TRAFFIC,
    IMAGES,
    LOAD_TIME,
    MESSAGES,
    RESULTS,
    ROAD_USERS,
    SCORED_LAKE,
    count_classes,
    class_count_columns,
    level,
    uri_part,
)

CREATE_WAREHOUSE = f"""
SELECT 'dim_cameras' AS table_name, camera_id AS member_key, location AS member_name, latitude,
       longitude, {LOAD_TIME} AS created_at
FROM {CAMERAS}
UNION ALL
SELECT 'dim_vehicles', vehicle_type_id::VARCHAR, vehicle_type_name, NULL, NULL, NULL
FROM {ROAD_USERS}
UNION ALL
SELECT 'dim_vehicles', '0', 'Unknown', NULL, NULL, NULL
"""

UPSERT_CAMERAS = f"""
WITH accepted AS (
    SELECT * FROM camera_updates
    WHERE camera_id != '' AND location IS NOT NULL AND latitude BETWEEN -90 AND 90
      AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
    QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY update_seq DESC) = 1
)
SELECT * EXCLUDE (update_seq), {LOAD_TIME} AS created_at,
       if(camera_id IN (SELECT camera_id FROM dim_cameras), 'replaced', 'inserted') AS outcome
FROM accepted
UNION ALL
SELECT * EXCLUDE (load_seq), 'kept' FROM {CAMERAS}
WHERE camera_id NOT IN (SELECT camera_id FROM accepted)
"""

COMPACT_IMAGE_DIMENSION = """
SELECT * EXCLUDE (load_seq), load_seq, count(*) OVER (PARTITION BY image_id) - 1 AS replaced_rows
FROM dim_images QUALIFY load_seq = max(load_seq) OVER (PARTITION BY image_id)
"""

DEDUPE_FACTS = """
SELECT *, count(*) OVER (PARTITION BY event_id, vehicle_type_id) - 1 AS removed_rows
FROM fact_traffic_flow
QUALIFY row_number() OVER (
    PARTITION BY event_id, vehicle_type_id
    ORDER BY vehicle_count DESC, captured_at, inference_time_ms, camera_id, congestion_level,
             image_id
) = 1
"""

PARTITION_AND_EXPIRE_FACTS = """
SELECT *, CASE WHEN expired_rows = 0 THEN 'kept' WHEN kept_rows = 0 THEN 'dropped' ELSE 'trimmed'
          END AS outcome
FROM (
    SELECT (year(captured_at) * 100 + month(captured_at))::INT AS capture_month,
           count(*) FILTER (captured_at >= '2025-01-10') AS kept_rows,
           sum(if(captured_at >= '2025-01-10', vehicle_count, 0))::BIGINT AS kept_vehicles,
           count(*) FILTER (captured_at < '2025-01-10') AS expired_rows
    FROM fact_traffic_flow GROUP BY ALL
)
"""

EXPIRE_LAKE_IMAGES = f"""
WITH named AS (SELECT bucket, s3_key, s3_uri FROM {MESSAGES} WHERE json_type(document) = 'OBJECT'),
objects AS (SELECT *, 's3://' || bucket || '/' || s3_key AS uri FROM lake_objects)
SELECT bucket, s3_key,
       CASE WHEN stored_at >= {LOAD_TIME} - INTERVAL 3 DAYS THEN 'kept'
            WHEN uri IN (SELECT s3_uri FROM named) OR EXISTS (
                FROM named WHERE named.bucket = objects.bucket AND named.s3_key = objects.s3_key
            ) THEN 'held' ELSE 'deleted' END AS outcome,
       coalesce(octet_length(content), 0) AS content_bytes,
       (SELECT count(*) FROM {IMAGES} WHERE s3_uri = uri) AS catalog_images
FROM objects
"""

RESCORE_STORED_FRAMES = f"""
WITH frames AS (
    SELECT event_id, image_id, camera_id, captured_at, sum(n)::BIGINT AS old_total FROM (
        SELECT event_id, image_id, camera_id, captured_at, vehicle_type_id, max(vehicle_count) AS n
        FROM fact_traffic_flow GROUP BY ALL
    ) GROUP BY ALL
),
scored AS (
    SELECT image_id, classes, {count_classes("classes")} AS total FROM {IMAGES} JOIN {SCORED_LAKE}
    ON bucket = {uri_part("s3_uri", 1)} AND s3_key = {uri_part("s3_uri", 2)}
    WHERE classes IS NOT NULL
)
SELECT frames.*, {class_count_columns("classes")}, total::BIGINT AS new_total, {level("total")} AS new_level
FROM frames JOIN scored USING (image_id)
"""

FRAME_COUNTS_WIDE = """
SELECT event_id, camera_id, captured_at,
       max(n) FILTER (type = 1) AS car, max(n) FILTER (type = 2) AS motorcycle,
       max(n) FILTER (type = 3) AS bus, max(n) FILTER (type = 4) AS truck,
       max(n) FILTER (type = 5) AS pedestrian,
       sum(if(type BETWEEN 1 AND 5, 0, n))::BIGINT AS other_count, sum(n)::BIGINT AS total_vehicles,
       min(ms) AS inference_time_ms
FROM (
    SELECT event_id, camera_id, captured_at, vehicle_type_id AS type, max(vehicle_count) AS n,
           min(inference_time_ms) AS ms
    FROM fact_traffic_flow GROUP BY ALL
) GROUP BY ALL
"""

HOURLY_CAMERA_ROLLUP = f"""
SELECT camera_id, date_trunc('hour', captured_at) AS hour_start, count(*) AS frames,
       sum(total)::BIGINT AS total_vehicles, max(total) AS max_total,
       count(*) FILTER (total < 15) AS low_frames,
       count(*) FILTER (total BETWEEN 15 AND 44) AS medium_frames,
       count(*) FILTER (total >= 45) AS high_frames
FROM {FRAMES} GROUP BY ALL
"""

UPDATE_HOURLY_ROLLUP = f"""
WITH gains AS (
    SELECT camera_id, date_trunc('hour', coalesce(captured_at, scored_at)) AS hour_start,
           count(*) AS new_frames, sum(total)::BIGINT AS new_vehicles
    FROM (
        SELECT * FROM {RESULTS} WHERE event_id NOT IN (SELECT event_id FROM fact_traffic_flow)
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY result_seq) = 1
    ) GROUP BY ALL
)
SELECT camera_id, hour_start, coalesce(frames, 0) AS frames_before,
       coalesce(vehicles, 0) AS vehicles_before, frames_before + new_frames AS frames_after,
       vehicles_before + new_vehicles AS vehicles_after
FROM gains LEFT JOIN {HOURLY_TRAFFIC} USING (camera_id, hour_start)
"""

DAILY_TRAFFIC_ROLLUP = """
SELECT CASE grouping(capture_date, camera_id, vehicle_type_id)
           WHEN 0 THEN 'type' WHEN 1 THEN 'camera' WHEN 3 THEN 'day' ELSE 'all' END AS grain,
       capture_date, camera_id, vehicle_type_id, count(*) AS fact_rows,
       count(DISTINCT event_id) AS distinct_events, sum(vehicle_count)::BIGINT AS total_count,
       avg(inference_time_ms) AS avg_inference
FROM (SELECT *, captured_at::DATE AS capture_date FROM fact_traffic_flow)
GROUP BY ROLLUP (capture_date, camera_id, vehicle_type_id) HAVING count(*) > 0
"""

# Exact distinct counts, used as the baseline for the sketch estimates.
EXACT_DISTINCT_FRAMES = """
SELECT CASE grouping(camera_id, capture_date)
           WHEN 0 THEN 'camera_day' WHEN 1 THEN 'camera' WHEN 2 THEN 'day' ELSE 'all' END AS grain,
       camera_id, capture_date, count(*) AS fact_rows, count(DISTINCT event_id) AS frames
FROM (SELECT *, captured_at::DATE AS capture_date FROM fact_traffic_flow)
GROUP BY CUBE (camera_id, capture_date) HAVING count(*) > 0
"""

INFERENCE_PERCENTILES = """
SELECT if(camera_id IS NULL, 'all', 'camera') AS grain, camera_id, len(times) AS fact_rows,
       times[(50 * fact_rows + 99) // 100] AS p50_ms, times[(95 * fact_rows + 99) // 100] AS p95_ms,
       times[(99 * fact_rows + 99) // 100] AS p99_ms, times[fact_rows] AS max_ms
FROM (
    SELECT camera_id, list_sort(list(inference_time_ms)) AS times FROM fact_traffic_flow
    GROUP BY ROLLUP (camera_id) HAVING count(*) > 0
)
"""
