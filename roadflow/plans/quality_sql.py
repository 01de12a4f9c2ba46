"""DuckDB reference queries for the data quality checks."""

from roadflow.plans.common_sql import (
    CAMERAS,
    EVENTS,
    FRAMES,
    IMAGES,
    RESULTS,
    SCORED_LAKE,
    CAMERA_ID_OR_UNKNOWN,
    parse_iso_time,
    level,
)


def _rule_violations_sql(columns: str, source: str, **rules: str) -> str:
    """Build a query with one row per rule violation; `columns` may include `rule_name`."""
    return " UNION ALL ".join(
        f"SELECT {columns} FROM (SELECT *, '{name}' AS rule_name FROM {source}) WHERE {predicate}"
        for name, predicate in rules.items()
    )


VALIDATE_UPLOADS = _rule_violations_sql(
    "request_id, rule_name, camera_id",
    f"(SELECT *, {parse_iso_time('capture_timestamp')} AS taken FROM upload_requests)",
    no_image="coalesce(octet_length(image_data), 0) = 0",
    bad_image="octet_length(image_data) > 0 AND hex(image_data) NOT LIKE 'FFD8%FFD9'",
    no_camera="coalesce(camera_id, '') = ''",
    unregistered_camera="camera_id != '' AND camera_id NOT IN (SELECT camera_id FROM dim_cameras)",
    bad_capture_time="capture_timestamp != '' AND taken IS NULL",
    future_capture="taken > received_at + INTERVAL 300 SECOND",
)

VALIDATE_FACTS = f"""
WITH checked AS (
    SELECT event_id, camera_id, captured_at, total, count(*) AS fact_rows,
           min(vehicle_count) AS lowest, list(vehicle_type_id) AS types,
           list(congestion_level) AS levels,
           bool_or(vehicle_type_id NOT IN (SELECT vehicle_type_id FROM dim_vehicles)) AS unknown
    FROM fact_traffic_flow JOIN {FRAMES} USING (event_id, camera_id, captured_at) GROUP BY ALL
)
""" + _rule_violations_sql(
    "event_id, camera_id, captured_at, rule_name, fact_rows",
    "checked",
    negative_count="lowest < 0",
    bad_time="captured_at NOT BETWEEN '2020-01-01' AND '2025-04-10'",
    unknown_type="unknown",
    missing_type="NOT list_has_all(types, [1, 2, 3, 4, 5])",
    wrong_level=f"NOT list_contains(levels, {level('total')})",
)

VALIDATE_CAMERAS = f"""
WITH checked AS (
    SELECT *, count(*) OVER (PARTITION BY location) AS sharing,
           replace(location, ' ', '') = '' AS blank,
           (SELECT count(DISTINCT event_id) FROM fact_traffic_flow f
            WHERE f.camera_id = c.camera_id) AS affected_events
    FROM {CAMERAS} c
)
""" + _rule_violations_sql(
    "camera_id, rule_name, affected_events",
    "checked",
    missing_coordinates="coalesce(isnan(latitude), true) OR coalesce(isnan(longitude), true)",
    out_of_range="""(abs(latitude) > 90 AND NOT isnan(latitude))
                    OR (abs(longitude) > 180 AND NOT isnan(longitude))""",
    zero_coordinates="latitude = 0 AND longitude = 0",
    blank_location="blank",
    shared_location="NOT blank AND sharing > 1",
)

STAR_INTEGRITY = " UNION ALL ".join(
    [
        f"""SELECT '{issue}' AS issue, {key}::VARCHAR AS member_key, count(*) AS fact_rows,
                   sum(vehicle_count)::BIGINT AS total_vehicles
            FROM fact_traffic_flow WHERE {key} NOT IN (SELECT {key} FROM {table}) GROUP BY ALL"""
        for issue, key, table in (
            ("unregistered_camera", "camera_id", "dim_cameras"),
            ("unknown_type", "vehicle_type_id", "dim_vehicles"),
            ("missing_image", "image_id", "dim_images"),
        )
    ]
    + [
        f"""SELECT DISTINCT '{issue}', {key}, 0, 0 FROM {table}
            WHERE {key} NOT IN (SELECT {key} FROM fact_traffic_flow)"""
        for issue, key, table in (
            ("idle_camera", "camera_id", "dim_cameras"),
            ("image_without_facts", "image_id", "dim_images"),
        )
    ]
)

RECONCILE_LAKE = f"""
SELECT * FROM (
    SELECT bucket, s3_key,
           CASE WHEN declared_bytes IS NULL THEN
                    if('s3://' || bucket || '/' || s3_key IN (SELECT s3_uri FROM dim_images),
                       NULL, 'orphan')
                WHEN stored_at IS NULL THEN 'missing' WHEN content IS NULL THEN 'unreadable'
                WHEN declared_bytes != octet_length(content) THEN 'size_mismatch' END AS issue,
           declared_bytes, octet_length(content) AS stored_bytes
    FROM lake_objects FULL JOIN (
        SELECT bucket, s3_key, arg_min(file_size_bytes, delivery_seq) AS declared_bytes
        FROM {EVENTS} GROUP BY ALL
    ) USING (bucket, s3_key)
) WHERE issue IS NOT NULL
"""

DUPLICATE_LOAD_IMPACT = """
SELECT camera_id, sum(loads)::BIGINT AS fact_rows, fact_rows - count(*) AS surplus_rows,
       count(DISTINCT event_id) FILTER (loads > 1) AS repeated_events,
       sum(reported)::BIGINT AS reported_total, sum(clean)::BIGINT AS clean_total,
       (reported_total - clean_total) / nullif(clean_total, 0) AS overcount_ratio
FROM (
    SELECT camera_id, event_id, vehicle_type_id, count(*) AS loads, sum(vehicle_count) AS reported,
           max(vehicle_count) AS clean
    FROM fact_traffic_flow GROUP BY ALL
) GROUP BY camera_id
"""

REVIEW_SAMPLE = f"""
SELECT *, stratum_images / least(stratum_images, 5) AS sample_weight FROM (
    SELECT *, count(*) OVER (PARTITION BY camera_id, congestion_level) AS stratum_images
    FROM (
        SELECT DISTINCT camera_id, congestion_level, image_id, s3_uri
        FROM fact_traffic_flow JOIN {IMAGES} USING (image_id)
    )
    QUALIFY row_number() OVER (
        PARTITION BY camera_id, congestion_level ORDER BY sha256('review:' || image_id)
    ) <= 5
)
"""

RECORD_FAILURE_CAUSES = f"""
SELECT stage, source_id, image_id, cause, camera_id, min(failed_at) AS failed_at FROM (
    SELECT stage, request_id AS source_id, image_id, coalesce(error_text, 'unknown') AS cause,
           {CAMERA_ID_OR_UNKNOWN} AS camera_id, logged_at AS failed_at
    FROM upload_log LEFT JOIN upload_requests USING (request_id)
    WHERE NOT succeeded AND stage IN ('store', 'publish')
    UNION ALL
    SELECT 'detect', result_seq, image_id, error_text, camera_id, scored_at
    FROM {RESULTS} WHERE error_text IS NOT NULL
    UNION ALL
    SELECT 'load', delivery_seq, image_id,
           CASE WHEN stored_at IS NULL THEN 'missing' WHEN content IS NULL THEN 'unreadable'
                ELSE 'undecodable' END, camera_id, enqueued_at
    FROM {EVENTS} LEFT JOIN {SCORED_LAKE} USING (bucket, s3_key) WHERE classes IS NULL
) GROUP BY ALL
"""
