"""Redact faces and licence plates in stored images."""

import logging
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from roadflow import schemas
from roadflow.detectors.neural import Locator
from roadflow.detectors.pictures import (
    decode_image,
    encode_in_original_format,
    pixelate_regions,
)
from roadflow.sources.files import ship_library

BLURRED_OBJECTS = StructType(
    [
        *schemas.LAKE_OBJECTS,
        *schemas.record(blurred_regions=schemas.INT, failure=schemas.TEXT),
    ]
)


def blur_regions(
    objects: DataFrame, locator_factory: Callable[[], Locator]
) -> DataFrame:
    """Pixelate every region the model detects in each lake object and strip its image metadata.

    If an image cannot be processed, its row is kept with a `failure` reason and null content,
    so unredacted images never reach the output.
    """

    def blur_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locator = None

        def blur_image(
            content: bytes | None,
        ) -> tuple[bytes | None, int | None, str | None]:
            if content is None:
                return None, None, "unreadable"
            try:
                if (pixels := decode_image(content)) is None:
                    return None, None, "undecodable"
                regions = locator(pixels)[1]
                return (
                    encode_in_original_format(
                        pixelate_regions(pixels, regions), content
                    ),
                    len(regions),
                    None,
                )
            except Exception:
                logging.getLogger("roadflow").exception("an image could not be blurred")
                return None, None, "detector_error"

        for batch in batches:
            locator = locator_factory() if locator is None else locator
            contents, region_counts, failures = zip(
                *[blur_image(value.as_py()) for value in batch["content"]]
            )
            yield pa.record_batch(
                {
                    **dict(zip(batch.schema.names, batch.columns)),
                    "content": pa.array(contents, batch["content"].type),
                    "blurred_regions": pa.array(region_counts, pa.int32()),
                    "failure": pa.array(failures, batch["bucket"].type),
                }
            )

    ship_library(objects.sparkSession)
    return objects.select(*schemas.LAKE_OBJECTS.names).mapInArrow(
        blur_batches, BLURRED_OBJECTS
    )
