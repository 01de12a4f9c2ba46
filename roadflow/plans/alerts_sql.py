"""DuckDB reference SQL for the alert and upload lag queries."""

from roadflow.plans.common_sql import CAMERAS, FRAMES, IMAGES


def _runs_sql(frame_condition: str, gap_condition: str) -> str:
    """Build a gaps-and-islands query over consecutive frames that satisfy `frame_condition`.

    A run continues while `gap_condition` holds for `gap`, the seconds since the previous frame.
    """
    return f"""
    WITH marked AS (
        SELECT *, {frame_condition} AS matches, lag({frame_condition}) OVER along AS matched,
               epoch(captured_at - lag(captured_at) OVER along) AS gap,
               lead(event_id) OVER along IS NULL AS is_last
        FROM {FRAMES} WINDOW along AS (PARTITION BY camera_id ORDER BY captured_at, event_id)
    ),
    numbered AS (
        SELECT *, sum(if(matched AND {gap_condition}, 0, 1))
                  OVER (PARTITION BY camera_id ORDER BY captured_at, event_id) AS run
        FROM marked WHERE matches
    )
    SELECT camera_id, min(captured_at) AS started_at,
           first(event_id ORDER BY captured_at, event_id) AS first_event_id,
           max(captured_at) AS ended_at, count(*) AS frames, max(total) AS peak_total,
           avg(total) AS avg_total, bool_or(is_last) AS ongoing
    FROM numbered GROUP BY camera_id, run
    """


STUCK_ZERO_ALERTS = f"""
SELECT * EXCLUDE (peak_total, avg_total) FROM ({_runs_sql("total = 0", "true")}) WHERE frames >= 5
"""

HIGH_CONGESTION_ALERTS = f"""
SELECT * EXCLUDE (ongoing) FROM ({_runs_sql("total >= 45", "gap <= 5400")}) WHERE frames >= 2
"""

SILENT_CAMERA_ALERTS = f"""
WITH heard AS (
    SELECT camera_id, uploaded_at AS last_heard_at,
           lead(uploaded_at) OVER (PARTITION BY camera_id ORDER BY uploaded_at) AS next_heard_at
    FROM (
        SELECT DISTINCT camera_id, uploaded_at FROM fact_traffic_flow JOIN {IMAGES} USING (image_id)
    )
)
SELECT * FROM (
    SELECT camera_id,
           CASE WHEN last_heard_at IS NULL THEN 'never' WHEN next_heard_at IS NULL THEN 'ongoing'
                ELSE 'ended' END AS kind,
           last_heard_at, next_heard_at,
           date_diff('second', last_heard_at,
                     coalesce(next_heard_at, (SELECT max(uploaded_at) FROM {IMAGES})))
               AS silent_seconds
    FROM {CAMERAS} LEFT JOIN heard USING (camera_id)
) WHERE kind = 'never' OR silent_seconds > 10800
"""

TRAFFIC_ANOMALIES = f"""
WITH centred AS (
    SELECT *, median(total) OVER (PARTITION BY camera_id, hour(captured_at)) AS median_total
    FROM {FRAMES} QUALIFY count(*) OVER (PARTITION BY camera_id, hour(captured_at)) >= 5
),
spread AS (
    SELECT *, median(abs(total - median_total)) OVER (PARTITION BY camera_id, hour(captured_at))
              AS mad
    FROM centred
)
SELECT event_id, camera_id, captured_at, total AS total_vehicles, median_total, mad,
       (total - median_total) / greatest(mad, 1) AS score
FROM spread WHERE abs(score) > 5
"""

_FRAME_LAGS = f"""(
    SELECT DISTINCT image_id, camera_id, captured_at, uploaded_at,
           date_diff('second', captured_at, uploaded_at) AS lag_seconds
    FROM fact_traffic_flow JOIN {IMAGES} USING (image_id)
)"""

LATE_FRAMES = f"SELECT * FROM {_FRAME_LAGS} WHERE lag_seconds > 3600"

UPLOAD_LAG = f"""
SELECT * EXCLUDE (lags), lags[(50 * frames + 99) // 100] AS p50_seconds,
       lags[(95 * frames + 99) // 100] AS p95_seconds, lags[frames] AS max_seconds
FROM (
    SELECT camera_id, count(*) AS frames, count(*) FILTER (lag_seconds < 0) AS early_frames,
           count(*) FILTER (lag_seconds > 3600) AS late_frames, list_sort(list(lag_seconds)) AS lags
    FROM {_FRAME_LAGS} GROUP BY ALL
)
"""
