"""Create, seed and import the star schema."""

from datetime import datetime

from pyspark.sql import DataFrame

from roadflow import schemas
from roadflow.domain import ROAD_USERS, UNKNOWN_VEHICLE_TYPE
from roadflow.functions.times import moment
from roadflow.operators.dimensions import camera_list
from roadflow.sources.inputs import StarSchema, create_local_dataframe
from roadflow.sources.table import Batch
from roadflow.sources.warehouse import Warehouse

_SEED_BATCH = Batch("seed")
_IMPORT_BATCH = Batch("import")


def seed_vehicle_types(warehouse: Warehouse) -> None:
    """Seed the vehicle type dimension. Reruns are no-ops."""
    rows = [UNKNOWN_VEHICLE_TYPE, *[(user.type_id, user.name) for user in ROAD_USERS]]
    vehicle_types = create_local_dataframe(warehouse.spark, rows, schemas.VEHICLE_TYPES)
    warehouse.vehicle_types.append(vehicle_types.coalesce(1), _SEED_BATCH)


def seed_cameras(warehouse: Warehouse, cameras: DataFrame, load_time: datetime) -> None:
    """Seed each camera's current row, with `created_at` set to `load_time`. Reruns are no-ops."""
    seed_rows = camera_list(cameras).withColumn("created_at", moment(load_time))
    warehouse.cameras.upsert(seed_rows, _SEED_BATCH)


def create_warehouse(
    warehouse: Warehouse, cameras: DataFrame, load_time: datetime
) -> None:
    """Create the four tables if missing, and seed vehicle types and cameras. Reruns are no-ops."""
    for table in (
        warehouse.cameras,
        warehouse.vehicle_types,
        warehouse.images,
        warehouse.facts,
    ):
        table.create()
    seed_vehicle_types(warehouse)
    seed_cameras(warehouse, cameras, load_time)


def import_facts(warehouse: Warehouse, facts: DataFrame) -> None:
    """Import exported facts in read order, partitioned by capture month. Reruns are no-ops."""
    with_null_lineage = facts.selectExpr(
        "*", "NULL delivery_seq", "NULL count_source", "NULL failure"
    )
    warehouse.facts.append(with_null_lineage, _IMPORT_BATCH)


def import_star_schema(warehouse: Warehouse, star: StarSchema) -> None:
    """Import a full star schema export as is, including superseded dimension rows."""
    warehouse.vehicle_types.append(star.vehicle_types, _IMPORT_BATCH)
    warehouse.cameras.append(star.cameras, _IMPORT_BATCH)
    warehouse.images.append(star.images, _IMPORT_BATCH)
    import_facts(warehouse, star.facts)
