"""Warehouse storage for the star schema and its derived tables."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadflow import schemas
from roadflow.functions.times import to_calendar_date, moment, year_month_key
from roadflow.operators.keys import anti_join_history
from roadflow.sources.folder import Folder
from roadflow.sources.inputs import StarSchema
from roadflow.sources.table import Batch, Dimension, Partitioning, Table

FACT_SORT_COLUMNS = ("camera_id", "captured_at", "vehicle_type_id")


def partition_by_day(timestamp_col: str) -> Partitioning:
    """Return a daily partitioning on the given timestamp column."""
    return Partitioning("day", to_calendar_date(timestamp_col))


class Warehouse:
    """The star schema and its derived tables, stored under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.cameras = Dimension(spark, f"{location}/dim_cameras", schemas.CAMERAS)
        self.images = Dimension(spark, f"{location}/dim_images", schemas.IMAGES)
        self.vehicle_types = self.table("dim_vehicles", schemas.VEHICLE_TYPES)
        self.facts = Table(
            spark,
            f"{location}/fact_traffic_flow",
            schemas.STORED_FACTS,
            Partitioning(
                "capture_month",
                year_month_key("captured_at"),
                salt="hash(event_id) & 31",
            ),
            FACT_SORT_COLUMNS,
        )
        self.dead_letters = self.table("dead_letters", schemas.DEAD_LETTERS)
        self.deliveries = self.table("deliveries", schemas.DELIVERIES)

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open an existing warehouse. A mistyped location fails instead of appearing empty."""
        if not Folder(spark, location).names():
            raise FileNotFoundError(f"there is no warehouse at {location}")
        return cls(spark, location)

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        partitioning: Partitioning | None = None,
    ) -> Table:
        """Return the named warehouse table, such as a rollup or an alerts table."""
        return Table(self.spark, f"{self.location}/{name}", schema, partitioning)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with `df` and read it back."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()

    def tables(self, prefix: str = "") -> Iterator[Table]:
        """Recursively yield every table under the warehouse location."""
        for name in Folder(self.spark, self.location).names(prefix):
            table = self.table(prefix + name)
            yield from [table] if table.exists() else self.tables(f"{prefix}{name}/")

    def facts_between(
        self, since: datetime | None, until: datetime | None
    ) -> DataFrame:
        """Read the facts captured in `[since, until)`, pruning partitions for other months."""
        if since is None and until is None:
            return self.facts.read()
        start = since or datetime.min
        end = until - datetime.resolution if until else datetime.max
        month_keys = range(
            start.year * 100 + start.month, end.year * 100 + end.month + 1
        )
        facts_df = self.facts.read(
            [name for name in self.facts.partitions() if int(name) in month_keys]
        )
        return facts_df.filter(F.col("captured_at").between(moment(start), moment(end)))

    def stored_events(self) -> DataFrame:
        """Return every `event_id` that is in the fact table now or was during an earlier call.

        The IDs are kept in the narrow `stored_events` table, one row per event. It is updated
        incrementally from the fact files added since the last call, whichever job wrote them.
        """
        events_table = self.table(
            "stored_events", schemas.record(event_id=schemas.TEXT)
        )
        synced_version = events_table.batches().get("facts", 0)
        new_facts_df, current_version = self.facts.added_since(synced_version)
        if current_version > synced_version:
            ids_df = new_facts_df.select("event_id").distinct()
            if synced_version:
                ids_df = anti_join_history(
                    ids_df, events_table.read(), ["event_id"], new_facts_df.count()
                )
            events_table.append(ids_df, Batch("facts", current_version))
        return events_table.read()

    def compact(self, max_writes: int) -> None:
        """Compact the small files left by frequent batches in every table."""
        for table in self.tables():
            (self.facts if table.path == self.facts.path else table).compact(max_writes)

    def star(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> StarSchema:
        """Read a star schema snapshot. Facts are read first so every fact has its image row."""
        facts_df = self.facts_between(since, until)
        return StarSchema(
            facts_df, self.images.read(), self.cameras.read(), self.vehicle_types.read()
        )
