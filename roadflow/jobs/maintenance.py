"""Maintain the star schema: upserts, compaction, retention and recounts."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from roadflow.detectors import DetectorFactory
from roadflow.functions.times import moment
from roadflow.operators.counting import (
    count_objects,
    fact_rows,
    zero_fill_failed_frames,
)
from roadflow.operators.detection import with_congestion
from roadflow.operators.dimensions import (
    get_accepted_camera_updates,
    validate_camera_updates,
    compact_images,
    join_images,
)
from roadflow.operators.frames import aggregate_partial_counts, sum_partial_counts
from roadflow.operators.keys import latest_by_key, prefilter_by_keys
from roadflow.operators.lake import ADDRESS_COLUMNS, read_images, with_address
from roadflow.operators.quality import dedupe_facts
from roadflow.sources.scratch import materialize
from roadflow.sources.table import Batch, Table
from roadflow.sources.warehouse import Warehouse

_RESCORED_KEY = ("event_id", "image_id", "camera_id", "captured_at")
# Broadcast threshold. Full image ids are broadcast, so this many take about 80 MB.
_BROADCAST_IMAGES = 500_000


def upsert_cameras(
    warehouse: Warehouse, updates: DataFrame, load_time: datetime, batch: Batch
) -> None:
    """Upsert camera updates into the dimension; invalid ones go to `rejected_camera_updates`."""
    rejected = validate_camera_updates(updates).filter("reason IS NOT NULL")
    warehouse.table("rejected_camera_updates").append(rejected, batch)
    warehouse.cameras.upsert(get_accepted_camera_updates(updates, load_time), batch)


def compact_image_dimension(images: DataFrame, target: Table) -> None:
    """Overwrite `target` with the latest row per image. `images` may be read from `target`."""
    target.replace(compact_images(images))


def deduplicate_facts(facts: DataFrame, target: Table) -> None:
    """Overwrite `target` with one row per event and type. `facts` may be read from `target`."""
    target.replace(dedupe_facts(facts))


def expire_facts(facts: Table, cutoff: datetime) -> DataFrame:
    """Delete the rows captured before `cutoff`, and return `expired_rows` per month.

    Later month partitions are pruned from the scan and earlier ones are dropped entirely, so at most
    the cutoff month is rewritten.
    """
    cutoff_month = cutoff.year * 100 + cutoff.month
    is_expired = F.col("captured_at") < moment(cutoff)
    candidates = facts.read(
        [month for month in facts.partitions() if int(month) <= cutoff_month]
    )
    expired_counts = materialize(
        candidates.filter(is_expired)
        .groupBy(facts.partitioning.value.alias("capture_month"))
        .agg(F.count("*").alias("expired_rows")),
        "expired",
    )
    if months := {str(row.capture_month) for row in expired_counts.collect()}:
        retained = facts.read(months & {str(cutoff_month)}).filter(~is_expired)
        facts.replace(retained, partitions=months)
    return expired_counts


def _find_images_in_lake(images: DataFrame, lake: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the current catalog rows whose objects are in the lake; also return the count."""
    columns = ("image_id", "s3_uri", "load_seq")
    observation = Observation()
    current = with_address(latest_by_key(images.select(*columns), "image_id"))
    available = current.join(lake, ADDRESS_COLUMNS, "left_semi").select(*columns)
    materialized = materialize(
        available.observe(observation, F.count("*").alias("rows")), "held-images"
    )
    return materialized, observation.get["rows"]


def recount_images(
    facts: DataFrame,
    images: DataFrame,
    lake: DataFrame,
    make_detector: DetectorFactory,
    summarize: Callable[[DataFrame], DataFrame] = lambda facts: facts.select(
        "image_id"
    ).distinct(),
) -> DataFrame:
    """Return materialized new counts for each `image_id` that has facts and a decodable image.

    The detector runs on no other lake objects. Facts and catalog rows are retained longer than their
    images, so both are first filtered to the images still in the lake. `summarize` maps the filtered
    facts to the rows that the counts are joined to, which avoids a second scan for callers that need
    more than `image_id`.
    """
    available, available_count = _find_images_in_lake(images, lake)
    summary = summarize(
        prefilter_by_keys(facts, available, ["image_id"], available_count)
    )
    catalog = join_images(summary, available, "s3_uri", repeated=True)
    catalog = materialize(with_address(catalog).drop("s3_uri"), "counted-images")
    counts = read_images(
        catalog, lake, lambda objects: count_objects(objects, make_detector)
    )
    decoded = zero_fill_failed_frames(counts.filter("failure IS NULL"))
    return materialize(
        catalog.join(decoded, ADDRESS_COLUMNS).drop(*ADDRESS_COLUMNS), "recounted"
    )


def _get_existing_frames(facts: DataFrame) -> DataFrame:
    """Return one row per frame and image, with its `old_total` and earliest `delivery_seq`."""
    first_delivery_seq = F.min("delivery_seq").alias("delivery_seq")
    return (
        aggregate_partial_counts(facts, first_delivery_seq, key=_RESCORED_KEY)
        .groupBy(*_RESCORED_KEY)
        .agg(sum_partial_counts().alias("old_total"), first_delivery_seq)
    )


def _exclude_rescored_facts(
    facts: DataFrame, rescored: DataFrame, rescored_count: int
) -> DataFrame:
    """Anti-join the facts against the rescored frames. Keys containing a null never match.

    All frames of an image are rescored together, so a small set can be excluded with a broadcast
    join on image id alone. Above the broadcast threshold, this falls back to a shuffle join.
    """
    if rescored_count > _BROADCAST_IMAGES:
        return facts.join(
            rescored.select(*_RESCORED_KEY), list(_RESCORED_KEY), "left_anti"
        )
    rescored_ids = F.broadcast(rescored.selectExpr("image_id AS rescored_id"))
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in _RESCORED_KEY)
    return facts.join(
        rescored_ids, F.expr(f"image_id = rescored_id AND {key_not_null}"), "left_anti"
    )


def rescore_stored_frames(
    facts: Table, images: DataFrame, lake: DataFrame, make_detector: DetectorFactory
) -> DataFrame:
    """Recount the frames whose images are still in the lake, and replace their fact rows.

    Returns those frames with `old_total` and their new counts. Only the affected month partitions
    are rewritten, in a single atomic commit.
    """
    rescored = recount_images(
        facts.read(), images, lake, make_detector, _get_existing_frames
    )
    observation = Observation()
    if months := facts.partitions_of(
        rescored.observe(observation, F.count("*").alias("rows"))
    ):
        unchanged = _exclude_rescored_facts(
            facts.read(months), rescored, observation.get["rows"]
        )
        facts.replace(unchanged.unionByName(fact_rows(rescored)), partitions=months)
    return with_congestion(rescored)
