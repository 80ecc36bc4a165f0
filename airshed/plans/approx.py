"""Approximate and sampled queries over the landed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import approx
from airshed.plans.sqltext import EPOCH_SQL
from airshed.sources import tables


def approx_city_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile per city and pollutant."""
    return approx.approx_city_percentiles(tables.readings(spark, data_dir))


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting stations per country and day."""
    return approx.approx_distinct_locations(tables.readings(spark, data_dir))


# Exact distinct counts; the estimate equals them for small counts.
APPROX_DISTINCT_LOCATIONS_SQL = f"""
SELECT country, CAST(to_timestamp(t) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT location) AS locations, count(*) AS rows
FROM (SELECT country, location, {EPOCH_SQL} AS t FROM readings) r
WHERE t IS NOT NULL AND location IS NOT NULL GROUP BY ALL
"""


def heavy_hitter_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations delivering at least one percent of all readings."""
    return approx.heavy_hitter_locations(tables.readings(spark, data_dir))


HEAVY_HITTER_LOCATIONS_SQL = """
SELECT location, count(*) AS rows_estimate FROM readings GROUP BY location
HAVING count(*) >= 0.01 * (SELECT count(*) FROM readings)
"""


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About one percent of readings from each pollutant stratum."""
    return approx.stratified_sample(tables.readings(spark, data_dir))
