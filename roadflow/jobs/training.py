"""Train the models and save them, with their evaluation metrics, to the warehouse."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.domain import ROAD_USERS
from roadflow.models import calibration, clustering, seasonal
from roadflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FALLBACK_MODEL_PATH = "models/fallback_counts"


def _save_and_log_metrics(warehouse: Warehouse, name: str, metrics: DataFrame) -> None:
    log.info("%s: %s", name, warehouse.save(name, metrics).first().asDict())


def write_forecast(
    warehouse: Warehouse, facts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Write the hourly forecast, along with model and baseline error metrics."""
    forecast = seasonal.forecast_hourly_traffic(facts, cutoff)
    forecast = warehouse.save("models/hourly_forecast", forecast)
    _save_and_log_metrics(
        warehouse, "models/forecast_errors", seasonal.forecast_errors(forecast)
    )
    return forecast


def write_congestion_predictions(
    warehouse: Warehouse, facts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Write each holdout frame's high-congestion probability, plus model and baseline errors."""
    predictions = seasonal.predict_congestion(facts, cutoff)
    predictions = warehouse.save("models/congestion_predictions", predictions)
    _save_and_log_metrics(
        warehouse, "models/prediction_errors", seasonal.prediction_errors(predictions)
    )
    return predictions


def write_fallback_model(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Fit and write the fallback model, which imputes counts for loads without a detector."""
    return warehouse.save(FALLBACK_MODEL_PATH, seasonal.fit_fallback_counts(facts))


def write_camera_clusters(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Write the cluster centroids and per-camera cluster assignments, and return the assignments."""
    clusters = clustering.cluster_camera_profiles(facts)
    warehouse.save("models/cluster_profiles", clusters.centres)
    return warehouse.save("models/camera_clusters", clusters.cameras)


def write_calibration_rules(
    warehouse: Warehouse, facts: DataFrame, recounts: DataFrame
) -> DataFrame:
    """Fit and write `calibration_rules` that align the facts with a recount; return the full fit."""
    fit = warehouse.save(
        "models/calibration", calibration.fit_calibration_rules(facts, recounts)
    )
    type_names = F.create_map(
        *[F.lit(value) for user in ROAD_USERS for value in (user.type_id, user.name)]
    )
    rules = fit.withColumn(
        "vehicle_type_name", type_names[F.col("vehicle_type_id").cast("int")]
    )
    warehouse.table("calibration_rules", schemas.CALIBRATION_RULES).replace(rules)
    return fit
