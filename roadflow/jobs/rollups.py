"""Build the rollup tables and update the hourly rollup incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.detection import to_scored_frames
from roadflow.operators.frames import compute_frame_totals
from roadflow.operators.keys import first_by_key, anti_join_history
from roadflow.operators.rollups import (
    HOURLY_KEY,
    combine_hourly_rollups,
    daily_traffic_rollup,
    frame_sketches,
    hourly_camera_rollup,
)
from roadflow.schemas import LONG, TEXT, TIME, record
from roadflow.sources.table import Batch, Table
from roadflow.sources.warehouse import Warehouse, partition_by_day
from roadflow.streaming.run import cached

HOURLY_ROLLUP_SCHEMA = record(
    camera_id=TEXT,
    hour_start=TIME,
    frames=LONG,
    total_vehicles=LONG,
    max_total=LONG,
    low_frames=LONG,
    medium_frames=LONG,
    high_frames=LONG,
)
MERGED_FRAMES_SCHEMA = record(
    event_id=TEXT, camera_id=TEXT, captured_at=TIME, total=LONG, batch=TEXT
)


def build_daily_rollup(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Write `daily_traffic_rollup`."""
    return warehouse.save("daily_traffic_rollup", daily_traffic_rollup(facts))


def build_sketches(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Write `frame_sketches`, which supports approximate queries over any cameras and days."""
    return warehouse.save("frame_sketches", frame_sketches(facts))


def hourly_rollup_table(warehouse: Warehouse) -> Table:
    """Return the `hourly_camera_rollup` table, partitioned by day."""
    return warehouse.table(
        "hourly_camera_rollup", HOURLY_ROLLUP_SCHEMA, partition_by_day("hour_start")
    )


def build_hourly_rollup(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Rebuild the hourly rollup from all facts plus any merged frames not yet in the facts."""
    rollup = hourly_rollup_table(warehouse)
    frames = compute_frame_totals(facts)
    merged = warehouse.table("merged_frames", MERGED_FRAMES_SCHEMA)
    if merged.exists():
        pending = merged.read()
        merged.replace(anti_join_history(pending, facts, ["event_id"], pending.count()))
        frames = frames.unionByName(merged.read().drop("batch"))
    rollup.rebuild(hourly_camera_rollup(frames), merged.batches())
    return rollup.read()


def update_hourly_rollup(
    warehouse: Warehouse, results: DataFrame, facts: DataFrame, batch: Batch
) -> DataFrame:
    """Merge newly scored frames into the rollup of `facts`, and return the changed groups.

    The frames are first recorded in `merged_frames`, so a retried batch adds the same frames and a
    later batch cannot double-count an event. Only `event_id` is read from `facts`.
    """
    rollup = hourly_rollup_table(warehouse)
    merged = warehouse.table("merged_frames", MERGED_FRAMES_SCHEMA)
    batch_id = f"{batch.writer}#{batch.number}"
    if not merged.has(batch):
        scored = to_scored_frames(results).selectExpr(
            "event_id",
            "result_seq",
            "camera_id",
            "captured_at",
            "total_vehicles AS total",
        )
        existing_ids = facts.select("event_id").union(merged.read().select("event_id"))
        with cached(first_by_key(scored, "event_id", "result_seq")) as deduplicated:
            new_frames = anti_join_history(
                deduplicated, existing_ids, ["event_id"], deduplicated.count()
            )
            merged.append(new_frames.withColumn("batch", F.lit(batch_id)), batch)

    batch_rollup = hourly_camera_rollup(
        merged.read().filter(F.col("batch") == batch_id)
    )
    affected_days = rollup.partitions_of(batch_rollup)
    if affected_days:
        combined = combine_hourly_rollups(
            rollup.read(affected_days).unionByName(batch_rollup)
        )
        rollup.replace(combined, batch, affected_days)
    deltas = batch_rollup.selectExpr(
        *HOURLY_KEY, "frames AS new_frames", "total_vehicles AS new_vehicles"
    )
    return deltas.join(rollup.read(affected_days), HOURLY_KEY).selectExpr(
        *HOURLY_KEY,
        "frames - new_frames AS frames_before",
        "total_vehicles - new_vehicles AS vehicles_before",
        "frames AS frames_after",
        "total_vehicles AS vehicles_after",
    )
