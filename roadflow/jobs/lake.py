"""Maintain the image lake: import individual files and apply the retention policy."""

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.functions.names import object_uri
from roadflow.functions.times import moment
from roadflow.operators.dimensions import get_current_images
from roadflow.operators.events import REPAIRABLE_REASONS, decode_event
from roadflow.operators.lake import ADDRESS_COLUMNS, read_images
from roadflow.sources.external import read_bucket_objects
from roadflow.sources.files import read_file, ship_library
from roadflow.sources.folder import Folder
from roadflow.sources.lake import Lake
from roadflow.sources.scratch import materialize
from roadflow.sources.table import Table

_IMAGES_PER_BATCH = 32


def import_images(lake: Lake, path: str, bucket: str) -> int:
    """Import the files under `path` that are not yet in the lake, and return their count.

    Only the file listing is compared with the lake, so files already imported are never opened.
    """
    spark = lake.table.spark
    folder = Folder(spark, path).qualified_path()

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _IMAGES_PER_BATCH):
                chunk = batch.slice(start, _IMAGES_PER_BATCH)
                contents = [
                    read_file(f"{folder}/{key}") for key in chunk["s3_key"].to_pylist()
                ]
                content_index = chunk.schema.get_field_index("content")
                yield chunk.set_column(
                    content_index, "content", pa.array(contents, pa.binary())
                )

    listing = read_bucket_objects(spark, path, bucket).withColumn(
        "content", F.lit(None).cast("binary")
    )
    new_files = materialize(
        listing.join(lake.table.read(), ADDRESS_COLUMNS, "left_anti"), "new-images"
    )
    if count := new_files.count():
        ship_library(spark)
        repartitioned = new_files.repartitionByRange(
            spark.sparkContext.defaultParallelism, "s3_key"
        )
        objects = repartitioned.select(*schemas.LAKE_OBJECTS.names)
        lake.table.append(objects.mapInArrow(read_contents, schemas.LAKE_OBJECTS))
    return count


def classify_retention(
    objects: DataFrame, messages: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each object's size and retention `outcome`: `kept` if stored at or after the cutoff,
    else `held` if a valid or repairable message references its address or URI, else `deleted`.
    """
    is_recoverable = F.isnull("reason") | F.col("reason").isin(*REPAIRABLE_REASONS)
    references = (
        decode_event(messages)
        .filter(is_recoverable)
        .select(*ADDRESS_COLUMNS, "s3_uri")
        .distinct()
    )
    references = materialize(references, "named-images")
    by_address = references.select(
        *ADDRESS_COLUMNS, F.lit(True).alias("by_address")
    ).distinct()
    by_uri = references.select("s3_uri", F.lit(True).alias("by_uri")).distinct()
    outcome = (
        F.when(F.col("stored_at") >= moment(cutoff), "kept")
        .when(F.expr("by_address OR by_uri"), "held")
        .otherwise("deleted")
    )
    size = F.expr("bigint(coalesce(octet_length(content), 0)) AS content_bytes")
    return (
        objects.select(
            *ADDRESS_COLUMNS,
            object_uri(*ADDRESS_COLUMNS).alias("s3_uri"),
            "stored_at",
            size,
        )
        .join(by_address, ADDRESS_COLUMNS, "left")
        .join(by_uri, "s3_uri", "left")
        .select(*ADDRESS_COLUMNS, "s3_uri", outcome.alias("outcome"), "content_bytes")
    )


def expire_images(
    lake: Lake,
    messages: DataFrame,
    images: DataFrame,
    deletions: Table,
    cutoff: datetime,
) -> DataFrame:
    """Delete expired, unreferenced images from the lake, and return every object's outcome.

    Each deletion is first logged in `deletions`, with one row per affected catalog image. The
    affected day partitions are then rewritten atomically. Their old files are deleted if this run
    wrote them; otherwise they are left in place and listed by `Table.superseded`.
    """
    catalog = materialize(get_current_images(images, "s3_uri"), "catalog")
    catalog_counts = catalog.groupBy("s3_uri").agg(F.count("*").alias("catalog_images"))
    outcomes = classify_retention(lake.table.read(), messages, cutoff).join(
        catalog_counts, "s3_uri", "left"
    )
    outcomes = materialize(outcomes.fillna(0, ["catalog_images"]), "retention")
    deleted = outcomes.filter("outcome = 'deleted'")
    if days := lake.table.partitions_of(deleted):
        uncatalogued = deleted.filter("catalog_images = 0")
        audit_rows = catalog.join(deleted, "s3_uri").unionByName(
            uncatalogued, allowMissingColumns=True
        )
        audit_rows = audit_rows.select(*ADDRESS_COLUMNS, "content_bytes", "image_id")
        deletions.merge(audit_rows, lambda combined: combined.distinct())
        affected_day_outcomes = outcomes.filter(
            lake.table.partitioning.value.isin(days)
        )
        retained = affected_day_outcomes.filter("outcome != 'deleted'")
        lake.table.replace(
            read_images(retained, lake.table.read(days)), partitions=days
        )
    lake.table.purge()
    return outcomes.drop("s3_uri")
