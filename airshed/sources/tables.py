"""Reading the landed tables that the jobs work on.

Tables are Parquet, one folder or file per table under a data directory:
``readings`` (landed measurements), ``upload_lines`` (raw text of uploaded
NDJSON files), ``uploads`` (bucket upload events) and ``countries``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

READINGS_COLUMNS = (
    "reading_id", "file_name", "received_at", "location", "city", "country",
    "parameter", "value", "unit", "date", "coordinates", "averaging_period",
    "source_name", "source_type", "mobile", "attribution",
)

# Explicit schema of the landed measurements, so reads never infer.
READINGS_SCHEMA = (
    "reading_id bigint, file_name string, received_at timestamp, location string, "
    "city string, country string, parameter string, value double, unit string, "
    "date struct<utc:string,local:string>, "
    "coordinates struct<latitude:double,longitude:double>, "
    "averaging_period struct<value:double,unit:string>, source_name string, "
    "source_type string, mobile boolean, "
    "attribution array<struct<name:string,url:string>>"
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir`` (``name.parquet`` or ``name``)."""
    candidate = os.path.join(data_dir, f"{name}.parquet")
    if data_dir.startswith(("/", "file:")) and not os.path.exists(candidate.removeprefix("file:")):
        return os.path.join(data_dir, name)
    return candidate


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed measurements, columns in their documented order."""
    return read_table(spark, data_dir, "readings").select(*READINGS_COLUMNS)


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw NDJSON lines: ``file_name``, ``line_no`` (1-based) and ``line``."""
    return read_table(spark, data_dir, "upload_lines")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object-arrival events of the drop bucket."""
    return read_table(spark, data_dir, "uploads")


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country codes and names as delivered."""
    return read_table(spark, data_dir, "countries")
