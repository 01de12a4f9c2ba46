"""Run the end-to-end pipeline, from raw uploads to the vehicle summary."""

from datetime import datetime

from pyspark.sql import DataFrame

from roadflow.jobs.ingest import ingest_uploads
from roadflow.jobs.load import QueueLoad
from roadflow.jobs.setup import create_warehouse
from roadflow.operators.counting import Counter
from roadflow.operators.reports import vehicle_summary
from roadflow.sources.lake import Landing
from roadflow.sources.warehouse import Warehouse
from roadflow.streaming.run import StreamRun


def uploads_to_summary(
    requests: DataFrame,
    cameras: DataFrame,
    root: str,
    counter: Counter,
    load_time: datetime,
) -> DataFrame:
    """Load a request stream into the lake, queue and warehouse, and return the vehicle summary.

    Every stage stores its data and checkpoints under `root`, so a rerun resumes where it left off.
    """
    spark = cameras.sparkSession
    landing = Landing.under(spark, root)
    warehouse = Warehouse(spark, f"{root}/warehouse")
    create_warehouse(warehouse, cameras, load_time)
    ingest_uploads(requests, landing, StreamRun(f"{root}/checkpoints/ingest"))
    loader = QueueLoad(warehouse, landing.lake, counter, load_time=load_time)
    loader.run(landing.queue.stream(), StreamRun(f"{root}/checkpoints/load"))
    star = warehouse.star()
    return vehicle_summary(star.facts, star.cameras, star.vehicle_types)
