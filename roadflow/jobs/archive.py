"""Archive images to long-term storage with faces and licence plates blurred."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.detectors.neural import Locator
from roadflow.operators.lake import (
    ADDRESS_COLUMNS,
    iter_image_ranges,
    repartition_for_inference,
)
from roadflow.operators.redaction import BLURRED_OBJECTS, blur_regions
from roadflow.sources.scratch import materialize
from roadflow.sources.table import Partitioning, Table


def image_archive_table(spark: SparkSession, path: str) -> Table:
    """Return the table of blurred images. Detector errors go to a separate partition for retry."""
    state = F.expr("if(failure = 'detector_error', 'retry', 'settled')")
    return Table(
        spark, path, BLURRED_OBJECTS, Partitioning("state", state, regroup=False)
    )


def archive_blurred_images(
    lake: DataFrame,
    archive: Table,
    make_locator: Callable[[], Locator],
    tasks: int | None = None,
) -> None:
    """Blur and archive the lake objects that are not yet archived. The lake is not modified."""
    unarchived = lake.select(*ADDRESS_COLUMNS).join(
        archive.read(["settled"]), ADDRESS_COLUMNS, "left_anti"
    )
    pending = materialize(unarchived, "unarchived")
    if pending.isEmpty():
        return
    if "retry" in archive.partitions():
        orphaned_retries = archive.read(["retry"]).join(
            pending, ADDRESS_COLUMNS, "left_anti"
        )
        archive.replace(orphaned_retries, partitions=["retry"])
    for objects in iter_image_ranges(pending, lake):
        archive.append(
            blur_regions(repartition_for_inference(objects, tasks), make_locator)
        )
