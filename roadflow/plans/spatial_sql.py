"""DuckDB reference queries for the spatial plans. Brute force, so only suited to small tables."""

from roadflow.plans.common_sql import FRAMES, HOURLY_TRAFFIC, GEOLOCATED_CAMERAS

# All ordered camera pairs within a haversine distance of 500 metres, including self-pairs.
_NEIGHBOUR_PAIRS = f"""(
    SELECT a.camera_id AS camera_a, b.camera_id AS camera_b,
           2 * 6371000 * asin(least(1, sqrt(
               sin(radians(a.latitude - b.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(a.longitude - b.longitude) / 2) ** 2
           ))) AS distance_m
    FROM {GEOLOCATED_CAMERAS} a, {GEOLOCATED_CAMERAS} b WHERE distance_m <= 500
)"""

TRAFFIC_GRID = f"""
SELECT floor(latitude * 100)::INT AS cell_lat, floor(longitude * 100)::INT AS cell_lon,
       hour(captured_at)::INT AS hour_of_day, count(DISTINCT camera_id) AS cameras,
       count(*) AS frames, avg(total) AS avg_total, avg((total >= 45)::INT) AS high_share
FROM {FRAMES} JOIN {GEOLOCATED_CAMERAS} USING (camera_id) GROUP BY ALL
"""

NEIGHBOUR_CORRELATION = f"""
WITH hours AS {HOURLY_TRAFFIC}, pairs AS (SELECT * FROM {_NEIGHBOUR_PAIRS} WHERE camera_a < camera_b),
shared AS (
    SELECT camera_a, camera_b, a.avg_total AS x, b.avg_total AS y FROM pairs
    JOIN hours a ON a.camera_id = camera_a
    JOIN hours b ON b.camera_id = camera_b AND a.hour_start = b.hour_start
)
SELECT camera_a, camera_b, distance_m, count(x) AS shared_hours,
       if(count(x) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL)
           AS correlation
FROM pairs LEFT JOIN shared USING (camera_a, camera_b) GROUP BY ALL
"""

CAMERA_CORRIDORS = f"""
WITH RECURSIVE near AS {_NEIGHBOUR_PAIRS},
reached (camera_id, other) AS (
    SELECT camera_a, camera_b FROM near
    UNION SELECT camera_id, camera_b FROM reached JOIN near ON other = camera_a
)
SELECT camera_id, min(other) AS corridor_id, count(*) AS corridor_cameras,
       (SELECT count(*) - 1 FROM near WHERE camera_a = camera_id) AS neighbours
FROM reached GROUP BY camera_id
"""

JAM_CLUSTERS = f"""
WITH RECURSIVE spots AS (
    SELECT camera_id, hour_start, row_number() OVER (ORDER BY hour_start, camera_id) AS spot
    FROM {HOURLY_TRAFFIC} JOIN {GEOLOCATED_CAMERAS} USING (camera_id) WHERE avg_total >= 45
),
links AS (
    SELECT a.spot AS a, b.spot AS b FROM {_NEIGHBOUR_PAIRS}
    JOIN spots a ON a.camera_id = camera_a
    JOIN spots b ON b.camera_id = camera_b AND a.hour_start = b.hour_start
    UNION ALL
    SELECT a.spot, b.spot FROM spots a JOIN spots b USING (camera_id)
    WHERE abs(date_diff('hour', a.hour_start, b.hour_start)) = 1
),
reached (spot, other) AS (
    SELECT spot, spot FROM spots UNION SELECT spot, b FROM reached JOIN links ON other = a
)
SELECT arg_min(camera_id, spot) AS origin_camera, min(hour_start) AS first_hour,
       max(hour_start) AS last_hour, count(DISTINCT camera_id) AS cameras, count(*) AS spots
FROM spots JOIN (SELECT spot, min(other) AS jam FROM reached GROUP BY spot) USING (spot)
GROUP BY jam
"""
