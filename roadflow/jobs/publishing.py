"""Publish the dashboard datasets and the printed warehouse report."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.operators import reports
from roadflow.operators.dimensions import camera_list, camera_map
from roadflow.sources.inputs import StarSchema
from roadflow.sources.table import Table
from roadflow.sources.warehouse import Warehouse

# The column summed for each dashboard dataset's control total.
DASHBOARD_MEASURES = {
    "kpis": "total_vehicles",
    "cameras": "0",
    "traffic_summary": "total_count",
    "congestion_frames": "frame_count",
    "traffic_time_series": "total_vehicles",
    "image_catalog": "total_vehicles",
}

# The source columns for the subject, detail and amount of each report's lines.
REPORT_LINE_COLUMNS = {
    "cameras": ("camera_id", "location", "NULL"),
    "latest_images": ("image_id", "filename", "file_size_bytes"),
    "vehicle_summary": ("camera_id", "vehicle_type_name", "total_count"),
    "congestion_distribution": ("camera_id", "congestion_level", "total_frames"),
    "latest_flow": ("camera_id", "vehicle_type_name", "vehicle_count"),
}


def _publish_datasets(
    warehouse: Warehouse, folder: str, datasets: Mapping[str, DataFrame]
) -> dict[str, Table]:
    """Overwrite one table per dataset. The writes are independent, so they run concurrently."""
    tables = {name: warehouse.table(f"{folder}/{name}") for name in datasets}
    with ThreadPoolExecutor(len(datasets)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(warehouse.spark)(tables[name].replace), df
            )
            for name, df in datasets.items()
        ]
    for future in futures:
        future.result()
    return tables


def refresh_dashboard(warehouse: Warehouse, star: StarSchema) -> DataFrame:
    """Overwrite the six tables under `dashboard/`, and return control totals of the written data."""
    facts, images, cameras, vehicle_types = star
    datasets = {
        "kpis": reports.kpis(facts, images, cameras),
        "cameras": camera_map(cameras),
        "traffic_summary": reports.traffic_summary(facts, cameras, vehicle_types),
        "congestion_frames": reports.congestion_frames(facts),
        "traffic_time_series": reports.traffic_time_series(facts, cameras),
        "image_catalog": reports.image_catalog(facts, images, cameras),
    }
    totals = [
        table.read().selectExpr(
            f"'{name}' AS dataset",
            "count(*) AS row_count",
            f"coalesce(sum({DASHBOARD_MEASURES[name]}), 0) AS measure_total",
        )
        for name, table in _publish_datasets(warehouse, "dashboard", datasets).items()
    ]
    return reduce(DataFrame.unionByName, totals)


def write_warehouse_report(warehouse: Warehouse, star: StarSchema) -> dict[str, Table]:
    """Write the five reports under `report/`, each sorted in print order."""
    facts, images, cameras, vehicle_types = star
    datasets = {
        "cameras": camera_list(cameras).orderBy("camera_id"),
        "latest_images": reports.latest_images(images),
        "vehicle_summary": reports.vehicle_summary(facts, cameras, vehicle_types),
        "congestion_distribution": reports.congestion_distribution(facts),
        "latest_flow": reports.latest_flow(
            facts, vehicle_types, tie_break=("vehicle_type_name",)
        ),
    }
    return _publish_datasets(warehouse, "report", datasets)


def _with_row_position(table: Table) -> DataFrame:
    """Read a sorted table, adding the `part` and `row` sort keys that restore its write order."""
    return table.read().selectExpr(
        "*",
        "struct(length(_metadata.file_name) AS width, _metadata.file_name) AS part",
        "_metadata.row_index AS row",
    )


def restore_write_order(table: Table) -> DataFrame:
    """Return a report's rows in the order they were written."""
    return _with_row_position(table).orderBy("part", "row").drop("part", "row")


def build_report_lines(tables: Mapping[str, Table]) -> DataFrame:
    """Return the written reports as numbered lines.

    A line number is the row's position in its file plus the row count of the preceding files, which
    avoids shuffling a whole report into a single partition.
    """
    lines = reduce(
        DataFrame.unionByName,
        [
            _with_row_position(tables[name]).selectExpr(
                f"'{name}' AS report",
                "part",
                "row",
                f"{subject} AS subject",
                f"{detail} AS detail",
                f"bigint({amount}) AS amount",
            )
            for name, (subject, detail, amount) in REPORT_LINE_COLUMNS.items()
        ],
    )
    running_total = F.sum("count").over(Window.partitionBy("report").orderBy("part"))
    offsets = (
        lines.groupBy("report", "part")
        .count()
        .withColumn("earlier", running_total - F.col("count"))
    )
    return lines.join(offsets, ["report", "part"]).selectExpr(
        "report", "earlier + row + 1 AS line_no", "subject", "detail", "amount"
    )
