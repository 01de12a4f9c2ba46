"""DuckDB reference queries for the trend plans."""

from roadflow.plans.common_sql import CAMERAS, FRAMES, HOURLY_TRAFFIC, level

_DAILY_TRAFFIC = f"""(
    SELECT camera_id, captured_at::DATE AS capture_date, count(*) AS frames,
           sum(total)::DOUBLE / count(*) AS avg_total, count(*) FILTER (total >= 45) AS high_frames
    FROM {FRAMES} GROUP BY ALL
)"""

_FRAMES_WITH_NEXT = f"""(
    SELECT *, lead(captured_at) OVER along AS next_at, lead(total) OVER along AS next_total
    FROM {FRAMES} WINDOW along AS (PARTITION BY camera_id ORDER BY captured_at, event_id)
)"""

DAY_PART_PROFILE = f"""
SELECT camera_id,
       CASE WHEN hour(captured_at) IN (7, 8, 9, 17, 18, 19) THEN 'peak'
            WHEN hour(captured_at) BETWEEN 6 AND 21 THEN 'normal' ELSE 'night' END AS day_part,
       count(*) AS frames, avg(total) AS avg_total, avg((total >= 45)::INT) AS high_share
FROM {FRAMES} GROUP BY ALL
"""

WEEKLY_TRAFFIC_PROFILE = f"""
SELECT camera_id, isodow(captured_at)::INT AS week_day, hour(captured_at)::INT AS hour_of_day,
       count(*) AS frames, count(DISTINCT captured_at::DATE) AS dates_seen, avg(total) AS avg_total,
       median(total) AS median_total
FROM {FRAMES} GROUP BY ALL
"""

DAILY_PEAK_HOUR = f"""
SELECT h.camera_id, capture_date, hour(hour_start)::INT AS peak_hour, h.frames AS peak_frames,
       h.avg_total AS peak_avg, d.avg_total AS day_avg, peak_avg / nullif(day_avg, 0) AS peak_ratio
FROM {HOURLY_TRAFFIC} h JOIN {_DAILY_TRAFFIC} d ON h.camera_id = d.camera_id AND hour_start::DATE = capture_date
QUALIFY row_number() OVER (
    PARTITION BY h.camera_id, capture_date ORDER BY h.avg_total DESC, hour_start
) = 1
"""

MOST_CONGESTED_CAMERAS = f"""
SELECT capture_date,
       row_number() OVER (
           PARTITION BY capture_date ORDER BY high_frames / frames DESC, high_frames DESC, camera_id
       )::INT AS day_rank,
       camera_id, location, frames, high_frames, high_frames / frames AS high_share
FROM {_DAILY_TRAFFIC} JOIN {CAMERAS} USING (camera_id) WHERE frames >= 3 QUALIFY day_rank <= 10
"""

ROLLING_TRAFFIC_AVERAGE = f"""
SELECT DISTINCT camera_id, captured_at, count(*) OVER last_hour AS window_frames,
       sum(total) OVER last_hour / count(*) OVER last_hour AS rolling_avg
FROM {FRAMES}
WINDOW last_hour AS (PARTITION BY camera_id ORDER BY captured_at RANGE INTERVAL 1 HOUR PRECEDING)
"""

WEEK_OVER_WEEK_CHANGE = f"""
SELECT d.camera_id, d.capture_date, d.frames, d.avg_total, earlier.avg_total AS previous_avg,
       d.avg_total / nullif(earlier.avg_total, 0) AS week_ratio
FROM {_DAILY_TRAFFIC} d LEFT JOIN {_DAILY_TRAFFIC} earlier
ON d.camera_id = earlier.camera_id AND d.capture_date = earlier.capture_date + 7
"""

CONGESTION_TRANSITIONS = f"""
SELECT *, transitions / sum(transitions) OVER (PARTITION BY camera_id, from_level) AS probability
FROM (
    SELECT camera_id, {level("total")} AS from_level, {level("next_total")} AS to_level,
           count(*) AS transitions
    FROM {_FRAMES_WITH_NEXT} WHERE epoch(next_at - captured_at) <= 5400 GROUP BY ALL
)
"""

TIME_IN_CONGESTION = f"""
WITH spans AS (
    SELECT *, least(next_at, captured_at + INTERVAL 1 HOUR) AS held_until,
           unnest([captured_at::DATE, captured_at::DATE + 1]) AS on_date
    FROM {_FRAMES_WITH_NEXT}
)
SELECT camera_id, on_date, {level("total")} AS congestion_level, sum(held)::BIGINT AS held_seconds
FROM (
    SELECT *, date_diff('second', greatest(captured_at, on_date::TIMESTAMP),
                        least(held_until, (on_date + 1)::TIMESTAMP)) AS held
    FROM spans
) WHERE held > 0 GROUP BY ALL
"""

FILL_HOURLY_GAPS = f"""
WITH observed AS {HOURLY_TRAFFIC},
grid AS (
    SELECT camera_id, capture_date + to_hours(unnest(range(24))) AS hour_start FROM {_DAILY_TRAFFIC}
),
placed AS (
    SELECT grid.*, a.frames, a.avg_total AS a_avg, b.avg_total AS b_avg,
           date_diff('hour', a.hour_start, grid.hour_start) AS since,
           date_diff('hour', a.hour_start, b.hour_start) AS gap
    FROM grid
    ASOF LEFT JOIN observed a ON grid.camera_id = a.camera_id AND grid.hour_start >= a.hour_start
    ASOF LEFT JOIN observed b ON grid.camera_id = b.camera_id AND grid.hour_start <= b.hour_start
)
SELECT camera_id, hour_start, if(gap = 0, frames, 0) AS frames,
       CASE WHEN gap = 0 THEN a_avg WHEN gap <= 6 THEN a_avg + (b_avg - a_avg) * since / gap END
           AS avg_total,
       CASE WHEN gap = 0 THEN 'observed' WHEN gap <= 6 THEN 'interpolated' ELSE 'missing' END
           AS origin
FROM placed
"""

CAMERA_STATUS_BOARD = f"""
SELECT camera_id, location, event_id, captured_at, total AS total_vehicles,
       {level("total")} AS congestion_level,
       date_diff('second', captured_at, TIMESTAMP '2025-04-07') AS age_seconds
FROM {CAMERAS} LEFT JOIN (
    SELECT * FROM {FRAMES} WHERE captured_at <= '2025-04-07'
    QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY captured_at DESC, event_id DESC) = 1
) USING (camera_id)
"""

TRAFFIC_BY_LOCATION_AS_OF = f"""
SELECT camera_id, location, count(*) AS frames, sum(total)::BIGINT AS total_vehicles,
       min(captured_at) AS first_captured_at, max(captured_at) AS last_captured_at
FROM (
    SELECT *, (SELECT location FROM dim_cameras c
               WHERE c.camera_id = f.camera_id AND created_at <= captured_at
               ORDER BY created_at DESC, load_seq DESC LIMIT 1) AS location
    FROM {FRAMES} f
) GROUP BY ALL
"""
