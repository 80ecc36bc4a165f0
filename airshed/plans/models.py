"""Model-based queries over the hourly series of the landed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import models
from airshed.sources import tables


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations clustered by their average daily PM2.5 profile."""
    return models.station_profile_clusters(tables.readings(spark, data_dir))


def pm25_next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour PM2.5 forecast per city for hours from April 2025 on."""
    return models.pm25_next_hour_forecast(tables.readings(spark, data_dir))


def pm25_imputation_from_pm10(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 estimates at station hours with PM10 but no PM2.5."""
    return models.pm25_imputation_from_pm10(tables.readings(spark, data_dir))


def calibrate_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research and volunteer sensors corrected against their city's official stations, from April 2025 on."""
    return models.calibrate_sensors(tables.readings(spark, data_dir))
