"""Batch job that rebuilds the alert tables from historical data."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from roadflow.operators import alerts
from roadflow.sources.inputs import StarSchema, Tables
from roadflow.sources.table import Table
from roadflow.sources.warehouse import Warehouse

ALERTS: dict[str, Callable[[StarSchema | Tables], DataFrame]] = {
    "stuck_zero_alerts": lambda star: alerts.stuck_zero_alerts(star.facts),
    "high_congestion_alerts": lambda star: alerts.high_congestion_alerts(star.facts),
    "silent_camera_alerts": lambda star: alerts.silent_camera_alerts(
        star.facts, star.images, star.cameras
    ),
}


def refresh_alerts(warehouse: Warehouse, star: StarSchema | Tables, name: str) -> Table:
    """Recompute and overwrite one of the `ALERTS` tables.

    A late-arriving frame can extend, merge or invalidate earlier alerts. A full overwrite corrects
    those and ensures that reruns never create duplicate alerts.
    """
    table = warehouse.table(name)
    table.replace(ALERTS[name](star))
    return table
