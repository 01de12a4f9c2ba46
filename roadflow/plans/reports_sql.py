"""DuckDB reference queries for the dashboard panels and printed reports."""

from roadflow.plans.common_sql import (
    CAMERAS,
    IMAGES,
    SCORED_LAKE,
    VEHICLE_TYPES,
    round_half_even,
    uri_part,
)

TRAFFIC_KPIS = f"""
SELECT (SELECT count(DISTINCT camera_id) FROM dim_cameras) AS total_cameras,
       (SELECT count(DISTINCT image_id) FROM dim_images) AS total_images,
       coalesce(sum(vehicle_count), 0)::BIGINT AS total_vehicles,
       {round_half_even("sum(inference_time_ms)::DOUBLE / count(*)", 10)} AS avg_inference
FROM fact_traffic_flow
"""

TRAFFIC_SUMMARY = f"""
SELECT camera_id, location, vehicle_type_name, sum(vehicle_count)::BIGINT AS total_count,
       sum(vehicle_count)::DOUBLE / count(*) AS avg_count
FROM fact_traffic_flow JOIN {CAMERAS} USING (camera_id) JOIN {VEHICLE_TYPES} USING (vehicle_type_id)
GROUP BY ALL
"""

VEHICLE_SUMMARY = f"""
SELECT * EXCLUDE (avg_count), {round_half_even("avg_count", 100)} AS avg_count_per_frame
FROM ({TRAFFIC_SUMMARY}) ORDER BY camera_id, total_count DESC, vehicle_type_name
"""

VEHICLE_MIX = f"""
SELECT vehicle_type_name, sum(total_count)::BIGINT AS total_count
FROM ({TRAFFIC_SUMMARY}) GROUP BY ALL
"""

CONGESTION_FRAMES = """
SELECT camera_id, congestion_level, count(DISTINCT event_id) AS frame_count
FROM fact_traffic_flow GROUP BY ALL
"""

CONGESTION_DISTRIBUTION = f"""
SELECT camera_id, congestion_level, frame_count AS total_frames,
       printf('%g%%', {round_half_even("100::DOUBLE * frame_count / all_frames", 100)}) AS percentage
FROM (
    SELECT *, sum(frame_count) OVER (PARTITION BY camera_id) AS all_frames
    FROM ({CONGESTION_FRAMES})
)
ORDER BY camera_id, total_frames DESC, congestion_level
"""

CONGESTION_MIX = f"""
SELECT congestion_level, sum(frame_count)::BIGINT AS frame_count,
       sum(frame_count) / sum(sum(frame_count)) OVER () AS frame_share
FROM ({CONGESTION_FRAMES}) GROUP BY congestion_level
"""

TRAFFIC_TIME_SERIES = f"""
SELECT captured_at, camera_id, location, sum(vehicle_count)::BIGINT AS total_vehicles,
       avg(inference_time_ms) AS avg_inference
FROM fact_traffic_flow JOIN {CAMERAS} USING (camera_id) GROUP BY ALL ORDER BY captured_at, camera_id
"""

IMAGE_CATALOG = f"""
SELECT *, format('{{}} | {{}} | {{}} (Xe đếm được: {{}}, Ùn tắc: {{}})', camera_id, location,
                 strftime(uploaded_at, '%Y-%m-%d %H:%M:%S'), total_vehicles, congestion_level)
          AS frame_label
FROM (
    SELECT image_id, filename, s3_uri, file_size_bytes, uploaded_at, camera_id, location,
           congestion_level, sum(vehicle_count)::BIGINT AS total_vehicles
    FROM fact_traffic_flow JOIN {IMAGES} USING (image_id) JOIN {CAMERAS} USING (camera_id)
    GROUP BY ALL
)
ORDER BY uploaded_at DESC, image_id, camera_id, congestion_level
"""

LATEST_IMAGES = f"""
SELECT image_id, filename, file_size_bytes, uploaded_at FROM {IMAGES}
ORDER BY uploaded_at DESC, image_id LIMIT 5
"""

LATEST_FLOW = f"""
SELECT captured_at, camera_id, vehicle_type_name, vehicle_count, congestion_level, inference_time_ms
FROM fact_traffic_flow JOIN {VEHICLE_TYPES} USING (vehicle_type_id)
ORDER BY captured_at DESC, camera_id, event_id, vehicle_type_id, vehicle_count, congestion_level,
         inference_time_ms
LIMIT 10
"""

STAR_JOIN = f"""
SELECT f.*, location, vehicle_type_name FROM fact_traffic_flow f
JOIN {CAMERAS} USING (camera_id) JOIN {VEHICLE_TYPES} USING (vehicle_type_id)
"""

CAMERA_LIST = f"SELECT camera_id, location, latitude, longitude FROM {CAMERAS}"

CAMERA_MAP = f"""
SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AS on_map FROM (
    SELECT camera_id, location, if(isnan(latitude), NULL, latitude::DOUBLE) AS latitude,
           if(isnan(longitude), NULL, longitude::DOUBLE) AS longitude
    FROM {CAMERAS}
)
"""

MAPPABLE_CAMERAS = f"SELECT * EXCLUDE (on_map) FROM ({CAMERA_MAP}) WHERE on_map"

CAMERA_DASHBOARD = f"""
WITH own AS (SELECT * FROM fact_traffic_flow WHERE camera_id = 'CAM-HUB-0001'),
shown AS (SELECT * FROM own WHERE camera_id IN (SELECT camera_id FROM dim_cameras))
SELECT 'vehicle_mix' AS panel, vehicle_type_name AS item, sum(vehicle_count)::BIGINT AS amount
FROM shown JOIN {VEHICLE_TYPES} USING (vehicle_type_id) GROUP BY ALL
UNION ALL
SELECT 'congestion_mix', congestion_level, count(DISTINCT event_id) FROM own GROUP BY ALL
UNION ALL
SELECT 'time_series', strftime(captured_at, '%Y-%m-%d %H:%M:%S'), sum(vehicle_count)::BIGINT
FROM shown GROUP BY ALL
UNION ALL
SELECT 'images', image_id, sum(vehicle_count)::BIGINT
FROM shown WHERE image_id IN (SELECT image_id FROM dim_images) GROUP BY ALL
UNION ALL
SELECT 'kpis', 'total_vehicles', coalesce(sum(vehicle_count), 0)::BIGINT FROM fact_traffic_flow
"""

FETCH_IMAGES_BY_URI = f"""
SELECT image_id, bucket, s3_key,
       CASE WHEN bucket IS NULL THEN 'bad_uri' WHEN stored_at IS NULL THEN 'missing'
            WHEN content IS NULL THEN 'unreadable' ELSE 'found' END AS status,
       octet_length(content) AS content_bytes, sha256(content) AS content_sha256
FROM (
    SELECT image_id, {uri_part("s3_uri", 1)} AS bucket, {uri_part("s3_uri", 2)} AS s3_key
    FROM {IMAGES}
)
LEFT JOIN lake_objects USING (bucket, s3_key)
"""

FRAME_DRILLDOWN = f"""
WITH newest AS (
    SELECT camera_id, image_id, s3_uri FROM fact_traffic_flow JOIN {IMAGES} USING (image_id)
    WHERE camera_id IN (SELECT camera_id FROM dim_cameras)
    QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY uploaded_at DESC, image_id) = 1
)
SELECT newest.camera_id, image_id, s3_uri, vehicle_type_name, vehicle_count,
       content_bytes AS image_bytes
FROM newest JOIN fact_traffic_flow USING (image_id) JOIN {VEHICLE_TYPES} USING (vehicle_type_id)
JOIN ({FETCH_IMAGES_BY_URI}) USING (image_id)
ORDER BY newest.camera_id, vehicle_count DESC, vehicle_type_name
"""

REFRESH_DASHBOARD = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, count(*) AS row_count,
               coalesce(sum({measure}), 0)::BIGINT AS measure_total FROM ({query})"""
    for name, measure, query in (
        ("kpis", "total_vehicles", TRAFFIC_KPIS),
        ("cameras", "0", CAMERA_LIST),
        ("traffic_summary", "total_count", TRAFFIC_SUMMARY),
        ("congestion_frames", "frame_count", CONGESTION_FRAMES),
        ("traffic_time_series", "total_vehicles", TRAFFIC_TIME_SERIES),
        ("image_catalog", "total_vehicles", IMAGE_CATALOG),
    )
)

WAREHOUSE_REPORT = f"""
SELECT 'cameras' AS report, row_number() OVER (ORDER BY camera_id) AS line_no, camera_id AS subject,
       location AS detail, NULL::BIGINT AS amount
FROM {CAMERAS}
UNION ALL
SELECT 'latest_images', row_number() OVER (ORDER BY uploaded_at DESC, image_id), image_id, filename,
       file_size_bytes
FROM ({LATEST_IMAGES})
UNION ALL
SELECT 'vehicle_summary',
       row_number() OVER (ORDER BY camera_id, total_count DESC, vehicle_type_name),
       camera_id, vehicle_type_name, total_count
FROM ({TRAFFIC_SUMMARY})
UNION ALL
SELECT 'congestion_distribution',
       row_number() OVER (ORDER BY camera_id, frame_count DESC, congestion_level),
       camera_id, congestion_level, frame_count
FROM ({CONGESTION_FRAMES})
UNION ALL
SELECT 'latest_flow',
       row_number() OVER (ORDER BY captured_at DESC, camera_id, vehicle_type_name, vehicle_count)
           AS line_no,
       camera_id, vehicle_type_name, vehicle_count
FROM fact_traffic_flow JOIN {VEHICLE_TYPES} USING (vehicle_type_id) QUALIFY line_no <= 10
"""

# Omits the file_name column.
EXPORTED_PICTURES = f"""
SELECT camera_id, image_id, s3_uri, total_vehicles,
       CASE WHEN content IS NULL THEN 'unavailable' WHEN classes IS NULL THEN 'undecodable'
            ELSE 'saved' END AS status,
       if(status = 'saved', octet_length(content), NULL) AS file_bytes,
       if(status = 'saved', sha256(content), NULL) AS file_sha256
FROM (
    SELECT camera_id, image_id, sum(vehicle_count)::BIGINT AS total_vehicles FROM fact_traffic_flow
    WHERE camera_id IN (SELECT camera_id FROM dim_cameras) GROUP BY ALL
) JOIN {IMAGES} USING (image_id)
LEFT JOIN {SCORED_LAKE} ON bucket = {uri_part("s3_uri", 1)} AND s3_key = {uri_part("s3_uri", 2)}
"""
