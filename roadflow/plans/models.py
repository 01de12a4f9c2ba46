"""Plans that train and apply models on warehouse data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadflow.detectors.stand_in import stand_in_detector
from roadflow.jobs import training
from roadflow.jobs.maintenance import recount_images
from roadflow.models import hour_adjustment, inference_cost, seasonal
from roadflow.plans.common import TRAINING_CUT_OFF, new_warehouse
from roadflow.sources.inputs import Tables


def forecast_hourly_traffic(
    spark: SparkSession, folder: str, cut_off: datetime = TRAINING_CUT_OFF
) -> DataFrame:
    """Forecast each camera's hourly traffic for three days from the cutoff, alongside actuals."""
    facts = Tables(spark, folder).facts
    return training.write_forecast(new_warehouse(spark), facts, cut_off).drop(
        "baseline_avg"
    )


def predict_next_congestion(
    spark: SparkSession, folder: str, cut_off: datetime = TRAINING_CUT_OFF
) -> DataFrame:
    """Predict the probability of high congestion for each frame from the cutoff onward."""
    facts = Tables(spark, folder).facts
    predictions = training.write_congestion_predictions(
        new_warehouse(spark), facts, cut_off
    )
    return predictions.drop("baseline_probability")


def learn_fallback_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the count imputation model for failed frames, then apply it to new results."""
    tables = Tables(spark, folder)
    model = training.write_fallback_model(new_warehouse(spark), tables.facts)
    return seasonal.estimate_counts(tables.detector_results, model)


def cluster_camera_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cameras by their daily traffic profile."""
    return training.write_camera_clusters(
        new_warehouse(spark), Tables(spark, folder).facts
    )


def hour_adjusted_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return each camera's mean vehicle total, adjusted for the hours of day it observed."""
    return hour_adjustment.hour_adjusted_volume(Tables(spark, folder).facts)


def inference_cost_model(spark: SparkSession, folder: str) -> DataFrame:
    """Model inference time as a function of image size and vehicle count."""
    tables = Tables(spark, folder)
    return inference_cost.inference_cost_model(tables.facts, tables.images)


def fit_calibration_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Fit per-camera calibration rules from a recount of the images still in the lake."""
    tables = Tables(spark, folder)
    recounts = recount_images(
        tables.facts, tables.images, tables.lake_objects, stand_in_detector
    )
    return training.write_calibration_rules(
        new_warehouse(spark), tables.facts, recounts
    )
