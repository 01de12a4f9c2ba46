"""Streaming alerts. Like the live views, they store state in tables and never drop late data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.functions.names import request_camera_id
from roadflow.functions.times import HOUR_SECONDS, to_calendar_date, moment, seconds
from roadflow.functions.traffic import is_high
from roadflow.operators.alerts import STUCK_ZERO_FRAMES
from roadflow.operators.detection import count_detections
from roadflow.operators.keys import join_skewed_lookup
from roadflow.operators.quality import CLOCK_TOLERANCE_SECONDS
from roadflow.operators.runs import find_empty_streaks
from roadflow.schemas import DOUBLE, FLAG, INT, LONG, TEXT, TIME, record
from roadflow.sources.table import Batch, Table
from roadflow.sources.warehouse import Warehouse, partition_by_day
from roadflow.streaming.run import StreamRun, cached, validate_batch_order

FRESH_FRAMES_SCHEMA = record(
    event_id=TEXT, camera_id=TEXT, captured_at=TIME, total_vehicles=INT
)
CONGESTION_ALERTS_SCHEMA = record(
    camera_id=TEXT, window_start=TIME, frames=LONG, avg_total=DOUBLE, peak_total=INT
)
RECENT_RESULTS_SCHEMA = record(
    result_seq=LONG, camera_id=TEXT, scored_at=TIME, empty=FLAG, failed=FLAG
)
STUCK_ZERO_ALERTS_SCHEMA = record(
    result_seq=LONG,
    camera_id=TEXT,
    streak_started_at=TIME,
    alerted_at=TIME,
    failed_results=INT,
)
UNQUEUED_UPLOADS_SCHEMA = record(request_id=LONG, camera_id=TEXT, received_at=TIME)
EARLY_PUBLISHES_SCHEMA = record(request_id=LONG, logged_at=TIME)

WINDOW = timedelta(minutes=60)
WINDOW_SLIDE_DURATION = "15 minutes"
# How long a camera waits for a response to its upload.
UPLOAD_DEADLINE_SECONDS = 10


def _assign_windows(frames_df: DataFrame) -> DataFrame:
    window = F.window("captured_at", f"{WINDOW.seconds} seconds", WINDOW_SLIDE_DURATION)
    return frames_df.withColumn("window", window).withColumn(
        "window_start", F.col("window.start")
    )


def find_congested_windows(frames_df: DataFrame, min_frames: int = 2) -> DataFrame:
    """Return each camera's sliding windows whose deduplicated frames average high congestion."""
    return (
        _assign_windows(frames_df.distinct())
        .groupBy("camera_id", "window_start")
        .agg(
            F.count("*").alias("frames"),
            F.avg("total_vehicles").alias("avg_total"),
            F.max("total_vehicles").alias("peak_total"),
        )
        .filter((F.col("frames") >= min_frames) & is_high(F.col("avg_total")))
    )


def watch_congestion(
    results: DataFrame,
    warehouse: Warehouse,
    run: StreamRun,
    max_age: int = HOUR_SECONDS,
) -> Table:
    """Maintain one row per congested camera and window in `live_congestion_alerts`.

    Results not captured shortly before scoring are routed to `stale_results`. Each micro-batch
    recomputes the windows in its time range, so a later frame can also retract an alert.
    """
    alerts_table = warehouse.table(
        "live_congestion_alerts",
        CONGESTION_ALERTS_SCHEMA,
        partition_by_day("window_start"),
    )
    frames_table = warehouse.table(
        "fresh_frames", FRESH_FRAMES_SCHEMA, partition_by_day("captured_at")
    )
    stale_table = warehouse.table("stale_results", schemas.DETECTOR_RESULTS)
    capture_offset = F.expr("captured_at - scored_at")
    is_fresh = capture_offset.between(
        seconds(-max_age), seconds(CLOCK_TOLERANCE_SECONDS)
    ).eqNullSafe(True)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        stale_table.append(batch_df.filter(~is_fresh), batch)
        with cached(
            count_detections(batch_df.filter(is_fresh)).select(
                *FRESH_FRAMES_SCHEMA.names
            )
        ) as fresh_df:
            start = F.col("window_start")
            min_start, max_start, days = (
                _assign_windows(fresh_df)
                .agg(
                    F.min(start),
                    F.max(start),
                    F.collect_set(to_calendar_date(start).cast("string")),
                )
                .first()
            )
            if not days:
                return
            frames_table.append(fresh_df, batch)
        is_affected = start.between(
            moment(min_start), moment(max_start)
        ) & to_calendar_date(start).isin(days)
        next_days = [str(date.fromisoformat(day) + timedelta(days=1)) for day in days]
        in_range = F.col("captured_at").between(
            moment(min_start), moment(max_start + WINDOW)
        )
        congested_df = find_congested_windows(
            frames_table.read(days + next_days).filter(in_range)
        ).filter(is_affected)
        alerts_table.replace(
            alerts_table.read(days).filter(~is_affected).unionByName(congested_df),
            batch,
            days,
        )

    run.consume(results, process_batch, rewrites=[alerts_table])
    return alerts_table


def watch_stuck_zeros(
    results: DataFrame,
    warehouse: Warehouse,
    run: StreamRun,
    length: int = STUCK_ZERO_FRAMES,
) -> Table:
    """Append to `live_stuck_zero_alerts` when a camera reaches `length` consecutive empty results.

    Each camera's latest results are kept as state in `recent_results`. An out-of-order result for a
    camera fails the job, because emitted alerts cannot be retracted.
    """
    alerts_table = warehouse.table("live_stuck_zero_alerts", STUCK_ZERO_ALERTS_SCHEMA)
    state_table = warehouse.table("recent_results", RECENT_RESULTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if state_table.has(batch):
            return
        validate_batch_order(batch_df, state_table.read(), "camera_id", "result_seq")
        state_df = state_table.read().withColumn("is_new", F.lit(False))
        timeline_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(state_df)
        with cached(find_empty_streaks(timeline_df, length)) as streaks_df:
            new_alerts_df = streaks_df.filter("is_new AND alert IS NOT NULL")
            alerts_table.append(
                new_alerts_df.selectExpr("*", "alert.*", "scored_at AS alerted_at"),
                batch,
            )
            state_table.replace(streaks_df.filter("recent"), batch)

    flagged_df = count_detections(results).withColumn(
        "empty", F.col("total_vehicles") == 0
    )
    run.consume(
        flagged_df.select(*RECENT_RESULTS_SCHEMA.names),
        process_batch,
        rewrites=[state_table],
    )
    return alerts_table


def watch_unqueued_uploads(
    requests: DataFrame,
    log: DataFrame,
    warehouse: Warehouse,
    run: StreamRun,
    deadline: int = UPLOAD_DEADLINE_SECONDS,
) -> Table:
    """Track requests with no successful publish logged within `deadline` in `unqueued_uploads`.

    An on-time publish clears its alert however late its log row arrives. Log rows that arrive
    before their request are buffered in `early_publishes`. Each micro-batch rewrites only the daily
    partitions within `deadline` seconds of its rows.
    """
    alerts_table = warehouse.table(
        "unqueued_uploads", UNQUEUED_UPLOADS_SCHEMA, partition_by_day("received_at")
    )
    buffer_table = warehouse.table(
        "early_publishes", EARLY_PUBLISHES_SCHEMA, partition_by_day("logged_at")
    )
    is_on_time = F.expr("logged_at - received_at").between(
        seconds(0), seconds(deadline)
    )
    event_time = F.coalesce("received_at", "logged_at")
    affected_days = F.sequence(
        to_calendar_date(event_time - seconds(deadline)),
        to_calendar_date(event_time + seconds(deadline)),
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        days = alerts_table.partitions_of(
            batch_df.select(F.explode(affected_days).alias("received_at"))
        )
        new_requests_df = batch_df.filter("received_at IS NOT NULL").select(
            *UNQUEUED_UPLOADS_SCHEMA.names
        )
        new_publishes_df = batch_df.filter("logged_at IS NOT NULL").select(
            *EARLY_PUBLISHES_SCHEMA.names
        )
        pending_df = alerts_table.read(days).unionByName(new_requests_df)
        publishes_df = buffer_table.read(days).unionByName(new_publishes_df)
        joined_df = join_skewed_lookup(
            publishes_df, pending_df, "request_id", how="left"
        )
        confirmed_df = joined_df.filter(is_on_time).select("request_id").distinct()
        alerts_table.replace(
            pending_df.join(confirmed_df, "request_id", "left_anti"), batch, days
        )
        buffer_table.replace(
            joined_df.filter("received_at IS NULL").distinct(), batch, days
        )

    received_df = requests.withColumn("camera_id", request_camera_id()).select(
        *UNQUEUED_UPLOADS_SCHEMA.names
    )
    published_df = log.filter("stage = 'publish' AND succeeded").select(
        *EARLY_PUBLISHES_SCHEMA.names
    )
    events_df = received_df.unionByName(published_df, allowMissingColumns=True)
    run.consume(events_df, process_batch, rewrites=[alerts_table, buffer_table])
    return alerts_table
