"""Spatial queries over station positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import smog, spatial
from airshed.plans.sqltext import EPOCH_SQL
from airshed.sources import tables


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest other station of every station position."""
    return spatial.nearest_station(tables.readings(spark, data_dir))


_STATIONS = """SELECT DISTINCT location, struct_extract(coordinates, 'latitude') AS latitude,
  struct_extract(coordinates, 'longitude') AS longitude FROM readings
  WHERE location IS NOT NULL AND struct_extract(coordinates, 'latitude') IS NOT NULL
    AND struct_extract(coordinates, 'longitude') IS NOT NULL"""

# Brute force over all pairs of stations (for small test tables only).
NEAREST_STATION_SQL = f"""
WITH s AS ({_STATIONS}),
p AS (SELECT a.location, a.latitude, a.longitude, b.location AS nearest_location,
        b.latitude AS nearest_latitude, b.longitude AS nearest_longitude,
        2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
      FROM s a JOIN s b ON a.location <> b.location OR a.latitude <> b.latitude OR a.longitude <> b.longitude)
SELECT location, latitude, longitude,
  arg_min(nearest_location, (distance_km, nearest_location, nearest_latitude, nearest_longitude)) AS nearest_location,
  arg_min(nearest_latitude, (distance_km, nearest_location, nearest_latitude, nearest_longitude)) AS nearest_latitude,
  arg_min(nearest_longitude, (distance_km, nearest_location, nearest_latitude, nearest_longitude)) AS nearest_longitude,
  min(distance_km) AS distance_km
FROM p GROUP BY location, latitude, longitude
"""


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of station positions within one kilometre of each other, through chains."""
    return spatial.colocated_station_groups(tables.readings(spark, data_dir))


def pm25_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PM2.5 on a half-degree grid, also where no station stands."""
    return spatial.pm25_map(tables.readings(spark, data_dir))


# Brute force over every cell of the globe.
PM25_MAP_SQL = f"""
WITH v AS (SELECT location, latitude, longitude, CAST(to_timestamp(t) AT TIME ZONE 'UTC' AS DATE) AS day, avg(value) AS v
  FROM (SELECT *, {EPOCH_SQL} AS t, struct_extract(coordinates, 'latitude') AS latitude,
          struct_extract(coordinates, 'longitude') AS longitude FROM readings WHERE parameter = 'pm25') r
  WHERE t IS NOT NULL AND location IS NOT NULL AND value BETWEEN 0 AND 999999.9
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL),
c AS (SELECT a.range / 2 - 90 AS cell_lat, b.range / 2 - 180 AS cell_lon FROM range(360) a CROSS JOIN range(720) b),
d AS (SELECT *, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(cell_lat + 0.25 - latitude) / 2), 2)
          + cos(radians(latitude)) * cos(radians(cell_lat + 0.25)) * pow(sin(radians(cell_lon + 0.25 - longitude) / 2), 2)))) AS d
      FROM (SELECT DISTINCT location, latitude, longitude FROM v) s CROSS JOIN c)
SELECT cell_lat, cell_lon, day, count(*) AS stations, CASE WHEN min(d) = 0 THEN avg(v) FILTER (d = 0)
  ELSE sum(v / (d * d)) / sum(1 / (d * d)) END AS pm25
FROM v JOIN (SELECT * FROM d WHERE d <= 100) n USING (location, latitude, longitude) GROUP BY cell_lat, cell_lon, day
"""


def regional_smog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polluted days at neighbouring stations, joined into regional events."""
    return smog.regional_smog_events(tables.readings(spark, data_dir))
