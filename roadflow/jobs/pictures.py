"""Export stored images as files with their counts, for manual review of detector output."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.dimensions import join_images, join_camera_location
from roadflow.operators.keys import aggregate_in_buckets, join_skewed_lookup
from roadflow.operators.lake import filter_image, read_images, with_address
from roadflow.operators.quality import has_jpeg_markers
from roadflow.operators.reports import filter_camera
from roadflow.sources.files import publishing, ship_library
from roadflow.sources.folder import Folder
from roadflow.sources.inputs import StarSchema
from roadflow.sources.scratch import materialize
from roadflow.sources.table import Table


def _aggregate_image_counts(facts: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """Aggregate counts by type name, total vehicles and congestion levels per camera and image."""
    by_type = facts.groupBy("camera_id", "image_id", "vehicle_type_id").agg(
        F.sum("vehicle_count").alias("vehicles"),
        F.collect_set("congestion_level").alias("levels"),
    )
    type_count = F.when(
        F.isnotnull("vehicle_type_name"), F.struct("vehicle_type_name", "vehicles")
    )
    levels = F.array_sort(F.array_distinct(F.flatten(F.collect_list("levels"))))
    return (
        join_skewed_lookup(
            by_type, vehicle_types.distinct(), "vehicle_type_id", how="left"
        )
        .groupBy("camera_id", "image_id")
        .agg(
            F.sum("vehicles").alias("total_vehicles"),
            F.array_sort(F.collect_list(type_count)).alias("counts"),
            F.array_join(levels, ", ").alias("congestion_level"),
        )
    )


def _build_index_entries(star: StarSchema) -> DataFrame:
    """Return counts, location, URI and upload time per catalogued image of a registered camera."""
    aggregate_counts = partial(
        _aggregate_image_counts, vehicle_types=star.vehicle_types
    )
    entries = aggregate_in_buckets(star.facts, "image_id", aggregate_counts)
    return join_camera_location(
        join_images(entries, star.images, "s3_uri", "uploaded_at"), star.cameras
    )


def _write_image_files(objects: DataFrame, folder: str) -> DataFrame:
    """Write a file per `image_id` with a complete JPEG. Names are hashed so any id is path-safe."""

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if name:
                    with publishing(f"{folder}/{name}") as file:
                        file.write(content.as_buffer())
            yield batch.drop_columns("content")

    is_complete_jpeg = has_jpeg_markers(F.col("content"))
    file_metadata = {
        "file_name": F.regexp_replace(
            F.sha2("image_id", 256), "^(..).+", "pictures/$1/$0.jpg"
        ),
        "file_bytes": F.octet_length("content").cast("long"),
        "file_sha256": F.sha2("content", 256),
    }
    images = objects.filter("content IS NOT NULL").select(
        "image_id",
        F.when(is_complete_jpeg, "saved").otherwise("undecodable").alias("status"),
        *[
            F.when(is_complete_jpeg, value).alias(name)
            for name, value in file_metadata.items()
        ],
        "content",
    )
    return images.mapInArrow(write_files, images.drop("content").schema)


def export_pictures(
    star: StarSchema,
    lake: DataFrame,
    path: str,
    camera_id: str | None = None,
    image_id: str | None = None,
) -> DataFrame:
    """Export images to `path`, optionally filtered by camera or id, and return their index entries.

    The `index` table under `path` has an entry for every exported image, even if its `status` is
    `unavailable` or `undecodable`. Re-exporting an image overwrites its file and its entry.
    """
    spark = lake.sparkSession
    facts = filter_camera(star.facts, camera_id)
    if image_id is not None:
        facts = filter_image(facts, image_id)
        star = star._replace(images=filter_image(star.images, image_id))
    entries = materialize(
        _build_index_entries(star._replace(facts=facts)), "picture-entries"
    )
    addresses = with_address(entries.select("image_id", "s3_uri"))
    ship_library(spark)
    write_files = partial(
        _write_image_files, folder=Folder(spark, path).qualified_path()
    )
    files = read_images(addresses, lake, write_files, labels=["image_id"])
    entries = entries.join(files, "image_id", "left").fillna("unavailable", ["status"])
    index = Table(spark, f"{path}/index", entries.schema)
    if not index.exists():
        index.replace(entries)
        return index.read()
    entries = materialize(entries, "picture-index")
    unchanged_entries = index.read().join(
        entries, ["camera_id", "image_id"], "left_anti"
    )
    index.replace(entries.unionByName(unchanged_entries))
    return entries
