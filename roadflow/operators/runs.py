"""Run detection (gaps and islands) and state transitions over consecutive frames."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.domain import CONGESTION_LEVELS
from roadflow.functions.times import seconds
from roadflow.functions.traffic import congestion_level
from roadflow.operators.frames import FRAME_ORDER, compute_range_partitioned_totals
from roadflow.operators.slices import SLICE_COLUMN, assign_range_slices

# Frames further apart than this are not treated as consecutive: traffic in the gap is unknown.
MAX_FRAME_GAP_SECONDS = 5400


def _merge_adjacent_segments(
    segments: DataFrame, partition_col: str, max_gap: int | None, across_slices: bool
) -> DataFrame:
    """Merge adjacent matching segments within each camera and `partition_col` value.

    Non-matching segments only separate runs and are dropped unless first or last in the partition.
    """
    window = Window.partitionBy("camera_id", partition_col).orderBy(
        "started_at", "first_event_id"
    )
    continues_run = F.lag("matches").over(window) & F.col("matches")
    if max_gap is not None:
        continues_run &= F.col("started_at") - F.lag("ended_at").over(
            window
        ) <= seconds(max_gap)
    if across_slices:
        continues_run &= F.lag(SLICE_COLUMN).over(window) != F.col(SLICE_COLUMN)
    flags = {
        "opens": ~continues_run.eqNullSafe(True),
        "is_first": F.isnull(F.lag(SLICE_COLUMN).over(window)),
        "is_last": F.isnull(F.lead(SLICE_COLUMN).over(window)),
    }
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        segments.withColumns(flags)
        .filter("matches OR is_first OR is_last")
        .withColumn("run_no", F.count_if("opens").over(cumulative_window))
        .groupBy("camera_id", partition_col, "run_no", "matches")
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(if(opens, first_event_id, NULL)) AS first_event_id"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(frames) AS frames"),
            F.expr("sum(vehicles) AS vehicles"),
            F.expr("max(peak_total) AS peak_total"),
            F.expr("bool_or(is_last) AS is_last"),
        )
    )


def find_runs(
    facts: DataFrame, condition: Column, min_frames: int, max_gap: int | None = None
) -> DataFrame:
    """Find each camera's maximal runs of consecutive frames whose `total` satisfies `condition`.

    A gap of more than `max_gap` seconds ends a run. `ongoing` marks a run that includes the camera's
    last frame. Runs are found per slice, then those at slice boundaries are merged in a second pass.
    """
    segments = compute_range_partitioned_totals(facts).select(
        "camera_id",
        SLICE_COLUMN,
        condition.alias("matches"),
        F.col("captured_at").alias("started_at"),
        F.col("event_id").alias("first_event_id"),
        F.col("captured_at").alias("ended_at"),
        F.lit(1).alias("frames"),
        F.col("total").alias("vehicles"),
        F.col("total").alias("peak_total"),
    )
    is_valid_run = F.col("matches") & (F.col("frames") >= min_frames)
    is_boundary = F.expr("run_no = 1 OR is_last")
    # Interior runs are already complete. A unique partition key keeps them from being merged again.
    candidates = (
        _merge_adjacent_segments(segments, SLICE_COLUMN, max_gap, across_slices=False)
        .filter(is_boundary | is_valid_run)
        .withColumn(
            "complete_run", F.when(~is_boundary, F.struct(SLICE_COLUMN, "run_no"))
        )
    )
    runs = _merge_adjacent_segments(
        candidates, "complete_run", max_gap, across_slices=True
    ).filter(is_valid_run)
    return runs.selectExpr(
        "camera_id",
        "started_at",
        "first_event_id",
        "ended_at",
        "frames",
        "peak_total",
        "vehicles / frames AS avg_total",
        "is_last AND complete_run IS NULL AS ongoing",
    )


def congestion_transitions(
    facts: DataFrame, max_gap: int = MAX_FRAME_GAP_SECONDS
) -> DataFrame:
    """Compute frame-to-frame congestion level transition counts and probabilities per camera."""
    level_pairs = {
        f"{src}_{dst}": (src, dst)
        for src in CONGESTION_LEVELS
        for dst in CONGESTION_LEVELS
    }

    def label_transition(frame: Column, next_frame: Column) -> Column:
        within_max_gap = next_frame["captured_at"] - frame["captured_at"] <= seconds(
            max_gap
        )
        return F.when(
            within_max_gap, F.concat_ws("_", frame["level"], next_frame["level"])
        )

    frames = compute_range_partitioned_totals(facts).withColumn(
        "frame", F.struct(*FRAME_ORDER, congestion_level(F.col("total")).alias("level"))
    )
    slice_window = Window.partitionBy("camera_id", SLICE_COLUMN).orderBy(*FRAME_ORDER)
    slice_counts = (
        frames.withColumn("following", F.lead("frame").over(slice_window))
        .withColumn("step", label_transition(F.col("frame"), F.col("following")))
        .groupBy("camera_id", SLICE_COLUMN)
        .agg(
            F.min("frame").alias("first_frame"),
            F.max("frame").alias("last_frame"),
            *[F.expr(f"count_if(step = '{name}') AS {name}") for name in level_pairs],
        )
    )
    # Add the transition from each slice's last frame to the next slice's first frame.
    next_slice_start = F.lead("first_frame").over(
        Window.partitionBy("camera_id").orderBy(SLICE_COLUMN)
    )
    stack_args = ", ".join(
        f"'{src}', '{dst}', {name} + int(step <=> '{name}')"
        for name, (src, dst) in level_pairs.items()
    )
    transitions = (
        slice_counts.withColumn("following", next_slice_start)
        .withColumn("step", label_transition(F.col("last_frame"), F.col("following")))
        .selectExpr(
            "camera_id",
            f"stack({len(level_pairs)}, {stack_args}) (from_level, to_level, steps)",
        )
        .filter("steps > 0")
        .groupBy("camera_id", "from_level", "to_level")
        .agg(F.sum("steps").alias("transitions"))
    )
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("camera_id", "from_level")
    )
    return transitions.withColumn("probability", F.col("transitions") / total_outgoing)


def _flag_streaks(
    results: DataFrame, partition_col: str, streak_length: int
) -> DataFrame:
    """Add `alert` and the boundary flags `at_start` and `at_end` per camera and `partition_col`."""
    window = Window.partitionBy("camera_id", partition_col).orderBy("result_seq")
    streak_window = window.rowsBetween(1 - streak_length, Window.currentRow)
    empty_before_streak = F.lag("empty", streak_length).over(window)
    completes_streak = (
        F.count_if("empty").over(streak_window) == streak_length
    ) & ~empty_before_streak.eqNullSafe(True)
    alert_details = F.struct(
        F.first("scored_at").over(streak_window).alias("streak_started_at"),
        F.count_if("failed").over(streak_window).alias("failed_results"),
    )
    return results.withColumns(
        {
            "alert": F.when(completes_streak, alert_details),
            "at_start": F.isnull(empty_before_streak),
            "at_end": F.isnull(F.lead("empty", streak_length).over(window)),
        }
    )


def find_empty_streaks(results: DataFrame, streak_length: int) -> DataFrame:
    """Flag each camera's `streak_length`-th consecutive `empty` result with an `alert`.

    `recent` marks each camera's last rows, which a later batch needs to continue the streak. A row
    depends on the previous `streak_length` rows, so only rows near slice boundaries are compared
    again in the second pass.
    """
    slice_flags = _flag_streaks(
        assign_range_slices(results, "camera_id", "result_seq"),
        SLICE_COLUMN,
        streak_length,
    )
    candidates = slice_flags.filter(
        "at_start OR at_end OR alert IS NOT NULL"
    ).selectExpr(
        *results.columns,
        "NOT at_start AS settled",
        "alert AS settled_alert",
        "if(at_start OR at_end, NULL, result_seq) AS inner_row",
    )
    return _flag_streaks(candidates, "inner_row", streak_length).selectExpr(
        *results.columns,
        "if(settled, settled_alert, alert) AS alert",
        "at_end AND inner_row IS NULL AS recent",
    )
