"""Image lookups in the data lake.

Image bytes make up most of the data volume, so derived values are computed in the scan tasks
and only those small results are joined.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.names import object_uri, parse_object_uri
from roadflow.functions.rules import first_failed_rule
from roadflow.functions.times import epoch_seconds
from roadflow.operators.dimensions import (
    get_camera_ids,
    get_current_images,
    join_images,
    join_vehicle_type,
)
from roadflow.operators.keys import MAX_BROADCAST_KEYS, prefilter_by_keys
from roadflow.sources.inputs import StarSchema
from roadflow.sources.scratch import materialize, union_sequentially

ADDRESS_COLUMNS = ["bucket", "s3_key"]
_ROWS_PER_BUNDLE = 1000


def _iter_key_ranges(
    addresses: DataFrame, lake: DataFrame, sifted: bool = False
) -> Iterator[DataFrame]:
    """Yield lake objects by key range. `sifted` marks `addresses` as prefiltered and distinct."""
    row_count, min_key, max_key = addresses.selectExpr(
        "count(*)", "min(s3_key)", "max(s3_key)"
    ).first()
    objects = lake.filter(F.col("s3_key").between(min_key, max_key))
    has_labels = len(addresses.columns) > len(ADDRESS_COLUMNS)
    if not sifted and (has_labels or row_count > MAX_BROADCAST_KEYS):
        # Catalog rows outlive their images, so drop missing objects before partitioning or joining.
        existing = prefilter_by_keys(
            addresses, objects, ADDRESS_COLUMNS, objects.count(), MAX_BROADCAST_KEYS
        )
        existing = materialize(
            existing.select(*addresses.columns).distinct(), "stored-keys"
        )
        yield from _iter_key_ranges(existing, lake, sifted=True)
    elif row_count <= MAX_BROADCAST_KEYS:
        matched = prefilter_by_keys(objects, addresses, ADDRESS_COLUMNS, row_count)
        yield (
            matched.join(addresses.hint("shuffle_hash"), ADDRESS_COLUMNS)
            if has_labels
            else matched
        )
    else:
        # Range bounds are sampled, so aim well below the limit. Oversized ranges are split again.
        partitioned = addresses.repartitionByRange(
            2 * row_count // MAX_BROADCAST_KEYS, *addresses.columns
        )
        partitioned = materialize(
            partitioned.withColumn("range", F.spark_partition_id()),
            "key-ranges",
            "range",
        )
        for (range_id,) in sorted(partitioned.select("range").distinct().collect()):
            yield from _iter_key_ranges(
                partitioned.filter(F.col("range") == range_id).drop("range"),
                lake,
                sifted=True,
            )


def iter_image_ranges(
    addresses: DataFrame, lake: DataFrame, labels: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield the lake objects at `addresses` in consecutive key ranges, without shuffling the lake.

    Each range is small enough to broadcast its key hashes to the scan tasks. Keys are prefixed with
    their upload date, so Parquet predicate pushdown skips data outside the range. `addresses` is
    evaluated more than once and should be cached or materialized.

    `labels` are columns of `addresses` to attach, giving one row per object and distinct set of
    values. This shuffles the matched objects but does not sort them, so their bytes never spill.
    """
    return _iter_key_ranges(
        addresses.select("s3_key", "bucket", *labels).dropna(subset=ADDRESS_COLUMNS),
        lake,
    )


def read_images(
    addresses: DataFrame,
    lake: DataFrame,
    extract: Callable[[DataFrame], DataFrame] = lambda objects: objects,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Apply `extract` to each disjoint range from `iter_image_ranges` and union the results."""
    return union_sequentially(
        map(extract, iter_image_ranges(addresses, lake, labels)), "images"
    )


def get_image_sizes(
    addresses: DataFrame, lake: DataFrame, size_column: str
) -> DataFrame:
    """Return `get_object_sizes` for only the objects at `addresses`."""
    return read_images(
        addresses, lake, lambda objects: get_object_sizes(objects, size_column)
    )


def repartition_for_inference(
    objects: DataFrame, num_partitions: int | None
) -> DataFrame:
    """Optionally repartition for a slow model, since a small batch spans only a few files."""
    return (
        objects.repartition(num_partitions, *ADDRESS_COLUMNS)
        if num_partitions
        else objects
    )


def with_address(df: DataFrame) -> DataFrame:
    """Add `bucket` and `s3_key` columns parsed from `s3_uri`."""
    return df.withColumns(parse_object_uri(F.col("s3_uri")))


def get_object_sizes(lake: DataFrame, size_column: str) -> DataFrame:
    """Return each object's address and size in bytes, which is null for unreadable content."""
    return lake.select(
        *ADDRESS_COLUMNS, F.octet_length("content").cast("long").alias(size_column)
    )


def get_image_by_uri(lake: DataFrame, uri: str) -> DataFrame:
    """Return the object at `uri`, or no rows if there is none, using a filter on the scan."""
    bucket, key = parse_object_uri(F.lit(uri)).values()
    return lake.filter((F.col("bucket") == bucket) & (F.col("s3_key") == key))


def fetch_images_by_uri(images: DataFrame, lake: DataFrame) -> DataFrame:
    """Resolve each catalogued image's URI and return the object's status, size and SHA-256."""
    object_metadata = lake.select(
        *ADDRESS_COLUMNS,
        F.when(F.isnull("content"), "unreadable").otherwise("found").alias("status"),
        F.octet_length("content").cast("long").alias("content_bytes"),
        F.sha2("content", 256).alias("content_sha256"),
    )
    unmatched_status = F.when(F.isnull("bucket"), "bad_uri").otherwise("missing")
    return (
        with_address(get_current_images(images, "s3_uri"))
        .join(object_metadata, ADDRESS_COLUMNS, "left")
        .withColumn("status", F.coalesce("status", unmatched_status))
        .select(
            "image_id", *ADDRESS_COLUMNS, "status", "content_bytes", "content_sha256"
        )
    )


def filter_image(df: DataFrame, image_id: str) -> DataFrame:
    """Filter to one image. The id is bound as a literal, so it is safe from SQL injection."""
    return df.filter(F.col("image_id") == image_id)


def get_latest_image_per_camera(star: StarSchema) -> DataFrame:
    """Return the most recently uploaded catalogued image for each registered camera."""
    camera_images = star.facts.select("camera_id", "image_id").distinct()
    sort_key = F.struct(-epoch_seconds("uploaded_at"), "image_id", "s3_uri")
    return (
        join_images(camera_images, star.images, "uploaded_at", "s3_uri")
        .groupBy("camera_id")
        .agg(F.min(sort_key).alias("newest"))
        .join(get_camera_ids(star.cameras), "camera_id")
        .select("camera_id", "newest.image_id", "newest.s3_uri")
    )


def get_selected_image_details(
    selection: DataFrame, star: StarSchema, lake: DataFrame
) -> DataFrame:
    """Return the fact rows and size of each camera's selected image, largest count first.

    `selection` has `camera_id`, `image_id` and `s3_uri`, and should be cached or materialized.
    Duplicate rows are collapsed into chunks for the join and sort and expanded afterwards, so an
    image that was loaded many times stays cheap to process.
    """
    addresses = with_address(selection)
    sizes = get_image_sizes(addresses, lake, "image_bytes")
    fact_chunks = (
        prefilter_by_keys(star.facts, selection, ["image_id"], selection.count())
        .groupBy("image_id", "vehicle_type_id", "vehicle_count")
        .count()
        .selectExpr(
            "*", f"explode(sequence(1, count, {_ROWS_PER_BUNDLE})) AS first_copy"
        )
    )
    expand_chunks_sql = f"explode(sequence(first_copy, least(first_copy + {_ROWS_PER_BUNDLE - 1}, count)))"
    return (
        addresses.join(sizes, ADDRESS_COLUMNS, "left")
        .join(join_vehicle_type(fact_chunks, star.vehicle_types), "image_id")
        .orderBy(
            "camera_id", F.desc("vehicle_count"), "vehicle_type_name", "first_copy"
        )
        .selectExpr("*", expand_chunks_sql)
        .select(*selection.columns, "vehicle_type_name", "vehicle_count", "image_bytes")
    )


def get_image_breakdown(star: StarSchema, lake: DataFrame, image_id: str) -> DataFrame:
    """Return an image's counts by vehicle type, largest first, even if it cannot be fetched."""
    catalog_row = get_current_images(
        filter_image(star.images, image_id), "s3_uri"
    ).first()
    uri = catalog_row.s3_uri if catalog_row else None
    size = (
        get_object_sizes(get_image_by_uri(lake, uri or ""), "size")
        .agg(F.max("size"))
        .scalar()
    )
    return (
        join_vehicle_type(filter_image(star.facts, image_id), star.vehicle_types)
        .withColumns({"s3_uri": F.lit(uri).cast("string"), "image_bytes": size})
        .select(
            "image_id", "s3_uri", "vehicle_type_name", "vehicle_count", "image_bytes"
        )
        .orderBy(F.desc("vehicle_count"), "vehicle_type_name")
    )


def reconcile_lake(lake: DataFrame, events: DataFrame, images: DataFrame) -> DataFrame:
    """Return the addresses where the lake, queue and warehouse disagree, each with its `issue`."""
    stored_objects = get_object_sizes(lake, "stored_bytes").withColumn(
        "stored", F.lit(True)
    )
    queued_objects = events.select(*ADDRESS_COLUMNS, "delivery_seq", "file_size_bytes")
    addresses = (
        stored_objects.unionByName(queued_objects, allowMissingColumns=True)
        .groupBy(*ADDRESS_COLUMNS)
        .agg(
            F.max("stored").alias("stored"),
            F.min_by("file_size_bytes", "delivery_seq").alias("declared_bytes"),
            F.max("stored_bytes").alias("stored_bytes"),
        )
    )
    catalog_uris = images.select("s3_uri").distinct()
    is_queued = F.isnotnull("declared_bytes")
    rules = {
        "orphan": ~is_queued & F.isnull("s3_uri"),
        "missing": is_queued & F.isnull("stored"),
        "unreadable": is_queued & F.isnull("stored_bytes"),
        "size_mismatch": F.expr("declared_bytes != stored_bytes"),
    }
    return (
        addresses.join(
            catalog_uris, object_uri("bucket", "s3_key") == F.col("s3_uri"), "left"
        )
        .withColumn("issue", first_failed_rule(rules))
        .filter("issue IS NOT NULL")
        .select(*ADDRESS_COLUMNS, "issue", "declared_bytes", "stored_bytes")
    )
