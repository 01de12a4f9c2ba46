"""DuckDB reference queries for the streaming views and alerts after all input is processed."""

from roadflow.plans.common_sql import EVENTS, RESULTS, CAMERA_ID_OR_UNKNOWN, level

STREAM_DEDUPE_EVENTS = f"""
SELECT event_id, delivery_seq, enqueued_at, image_id, camera_id, capture_text AS capture_timestamp
FROM {EVENTS} QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_seq) = 1
"""

STREAM_HOURLY_COUNTS = """
SELECT date_trunc('hour', captured_at) AS hour_start, camera_id, vehicle_type_id,
       count(*) AS fact_rows, sum(vehicle_count)::BIGINT AS total_count,
       max(vehicle_count) AS max_count
FROM fact_traffic_flow GROUP BY ALL
"""

STREAM_CAMERA_STATUS = f"""
SELECT camera_id, results, failed_results, event_id, captured_at, total AS total_vehicles,
       {level("total")} AS congestion_level
FROM (
    SELECT camera_id, count(*) AS results, count(error_text) AS failed_results
    FROM {RESULTS} GROUP BY ALL
) LEFT JOIN (
    SELECT * FROM {RESULTS} WHERE error_text IS NULL AND captured_at <= scored_at + INTERVAL 1 DAY
    QUALIFY row_number() OVER (
        PARTITION BY camera_id ORDER BY captured_at DESC, result_seq DESC
    ) = 1
) USING (camera_id)
"""

STREAM_CAMERA_SESSIONS = f"""
WITH uploads AS (
    SELECT {CAMERA_ID_OR_UNKNOWN} AS camera_id, received_at, coalesce(octet_length(image_data), 0) AS size
    FROM upload_requests
),
gaps AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY camera_id ORDER BY received_at)
              > INTERVAL 1 HOUR AS opens
    FROM uploads
)
SELECT camera_id, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS uploads,
       sum(size)::BIGINT AS uploaded_bytes
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY camera_id ORDER BY received_at) AS number
    FROM gaps
) GROUP BY camera_id, number
"""

STREAM_CONGESTION_ALERTS = f"""
WITH frames AS (
    SELECT DISTINCT event_id, camera_id, captured_at, total FROM {RESULTS}
    WHERE captured_at BETWEEN scored_at - INTERVAL 1 HOUR AND scored_at + INTERVAL 5 MINUTE
)
SELECT camera_id, window_start, count(*) AS frames, avg(total) AS avg_total,
       max(total) AS peak_total
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, captured_at) - to_minutes(unnest([0, 15, 30, 45]))
              AS window_start
    FROM frames
) GROUP BY ALL HAVING count(*) >= 2 AND avg(total) >= 45
"""

STREAM_STUCK_ZERO_ALERTS = f"""
WITH streaks AS (
    SELECT *, count(*) FILTER (total != 0) OVER (PARTITION BY camera_id ORDER BY result_seq) streak
    FROM {RESULTS}
)
SELECT result_seq, camera_id, first(scored_at) OVER so_far AS streak_started_at,
       scored_at AS alerted_at, count(error_text) OVER so_far::INT AS failed_results
FROM streaks WHERE total = 0
WINDOW so_far AS (PARTITION BY camera_id, streak ORDER BY result_seq)
QUALIFY row_number() OVER so_far = 5
"""

STREAM_UNQUEUED_UPLOADS = f"""
SELECT request_id, {CAMERA_ID_OR_UNKNOWN} AS camera_id, received_at FROM upload_requests r
WHERE NOT EXISTS (
    SELECT 1 FROM upload_log l
    WHERE l.request_id = r.request_id AND stage = 'publish' AND succeeded
      AND logged_at BETWEEN received_at AND received_at + INTERVAL 10 SECOND
)
"""
