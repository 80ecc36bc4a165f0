"""Data-quality queries over the landed readings.  Each takes
``(spark, data_dir)``; ``*_SQL`` constants state the same result in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import quality as q
from airshed.plans.sqltext import EPOCH_SQL, KEPT_POLLUTANTS_SQL
from airshed.session import work_folder
from airshed.sources import tables

CONTENT = ", ".join(f'"{c}"' if c == "date" else c for c in q.CONTENT_COLUMNS)


def quarantine_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and rejected readings; return the rejects with their reason."""
    folder = work_folder(spark, "quarantine")
    q.write_quarantine(tables.readings(spark, data_dir), f"{folder}/readings")
    return q.rejected_rows(spark, f"{folder}/readings").select("reading_id", "file_name", "reason")


QUARANTINE_BAD_READINGS_SQL = f"""
SELECT reading_id, file_name, CASE WHEN t IS NULL THEN 'bad_time' WHEN value IS NULL THEN 'null_value'
  WHEN value < 0 THEN 'negative_value' WHEN city IS NULL THEN 'null_city'
  WHEN country IS NULL THEN 'null_country' END AS reason
FROM (SELECT *, {EPOCH_SQL} AS t FROM readings) r
WHERE t IS NULL OR value IS NULL OR value < 0 OR city IS NULL OR country IS NULL
"""


def parameter_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings dropped by the exact pollutant filter despite naming a kept pollutant."""
    return q.parameter_spelling_report(tables.readings(spark, data_dir))


PARAMETER_SPELLING_REPORT_SQL = """
SELECT parameter, norm, count(*) AS rows FROM (
  SELECT parameter, replace(lower(regexp_replace(parameter, '^\\s+|\\s+$', '', 'g')), '.', '') AS norm
  FROM readings WHERE parameter IS NOT NULL) x
WHERE norm IN ('o3', 'no2', 'co', 'pm10', 'pm25') AND parameter <> norm GROUP BY parameter, norm
"""


def timestamp_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and files per shape of the UTC time text."""
    return q.timestamp_format_audit(tables.readings(spark, data_dir))


TIMESTAMP_FORMAT_AUDIT_SQL = """
SELECT format, count(*) AS rows, count(DISTINCT file_name) AS files FROM (
  SELECT file_name, CASE
    WHEN u IS NULL THEN 'missing'
    WHEN regexp_full_match(u, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}Z') THEN 'ms_z'
    WHEN regexp_full_match(u, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z') THEN 's_z'
    WHEN regexp_full_match(u, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}[+-]\\d{2}:\\d{2}') THEN 'offset'
    ELSE 'other' END AS format
  FROM (SELECT file_name, struct_extract("date", 'utc') AS u FROM readings) a) b
GROUP BY format
"""


def local_time_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose local time disagrees with their UTC time."""
    return q.local_time_mismatch(tables.readings(spark, data_dir))


LOCAL_TIME_MISMATCH_SQL = f"""
SELECT reading_id, country, utc, "local", diff_seconds FROM (
  SELECT reading_id, country, struct_extract("date", 'utc') AS utc, struct_extract("date", 'local') AS "local",
    CAST(epoch(try_strptime(substr(struct_extract("date", 'local'), 1, 19), '%Y-%m-%dT%H:%M:%S')) AS BIGINT)
    - (CASE WHEN substr(struct_extract("date", 'local'), 20, 1) = '-' THEN -1 ELSE 1 END)
      * (CAST(substr(struct_extract("date", 'local'), 21, 2) AS INTEGER) * 3600
         + CAST(substr(struct_extract("date", 'local'), 24, 2) AS INTEGER) * 60)
    - t AS diff_seconds
  FROM (SELECT *, {EPOCH_SQL} AS t FROM readings) r
  WHERE t IS NOT NULL AND regexp_full_match(struct_extract("date", 'local'),
        '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}[+-]\\d{{2}}:\\d{{2}}')) x
WHERE diff_seconds <> 0
"""


def unit_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its value in µg/m³ where it can be expressed."""
    return q.unit_normalization(tables.readings(spark, data_dir))


UNIT_NORMALIZATION_SQL = """
SELECT reading_id, parameter, unit, value, CASE
  WHEN unit IN ('µg/m³', 'μg/m³', 'ug/m3') THEN value
  WHEN unit = 'ppm' AND parameter = 'no2' THEN value * 1880.0
  WHEN unit = 'ppm' AND parameter = 'o3' THEN value * 1963.0
  WHEN unit = 'ppm' AND parameter = 'co' THEN value * 1145.0
  WHEN unit = 'ppm' AND parameter = 'so2' THEN value * 2620.0 END AS value_ugm3
FROM readings
"""


def unit_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and pollutant series mixing units."""
    return q.unit_mismatch_report(tables.readings(spark, data_dir))


UNIT_MISMATCH_REPORT_SQL = f"""
SELECT city, parameter, list_sort(list_distinct(list(unit))) AS units, count(*) AS rows
FROM readings WHERE {KEPT_POLLUTANTS_SQL} GROUP BY city, parameter
HAVING count(DISTINCT unit) >= 2
"""


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differently written names of the same city."""
    return q.city_name_variants(tables.readings(spark, data_dir))


CITY_NAME_VARIANTS_SQL = """
SELECT city_key, list_sort(list_distinct(list(city))) AS variants, count(*) AS rows FROM (
  SELECT city, lower(regexp_replace(nfc_normalize(city), '^\\s+|\\s+$', '', 'g')) AS city_key
  FROM readings WHERE city IS NOT NULL) x
GROUP BY city_key HAVING count(DISTINCT city) >= 2
"""


def city_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names reported under more than one country."""
    return q.city_country_conflicts(tables.readings(spark, data_dir))


CITY_COUNTRY_CONFLICTS_SQL = """
SELECT city, list_sort(list_distinct(list(upper(trim(country))))) AS countries, count(*) AS rows
FROM readings WHERE city IS NOT NULL AND country IS NOT NULL GROUP BY city
HAVING count(DISTINCT upper(trim(country))) >= 2
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, readings that arrived more than a day late or early."""
    return q.late_arrival_report(tables.readings(spark, data_dir))


LATE_ARRIVAL_REPORT_SQL = f"""
SELECT file_name, count(*) AS rows, count(t) AS timed_rows,
  count(*) FILTER (WHERE epoch_us(received_at) - CAST(t AS BIGINT) * 1000000 > CAST(86400 AS BIGINT) * 1000000) AS late_rows,
  count(*) FILTER (WHERE epoch_us(received_at) - CAST(t AS BIGINT) * 1000000 < 0) AS early_rows,
  CAST(floor(max(epoch_us(received_at) - CAST(t AS BIGINT) * 1000000) / 1000000) AS BIGINT) AS max_delay_seconds
FROM (SELECT *, {EPOCH_SQL} AS t FROM readings) r GROUP BY file_name
"""


def duplicate_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements delivered under more than one reading id."""
    return q.duplicate_measurements(tables.readings(spark, data_dir))


DUPLICATE_MEASUREMENTS_SQL = """
SELECT location, parameter, struct_extract("date", 'utc') AS utc, count(DISTINCT reading_id) AS ids,
       count(DISTINCT file_name) AS files, count(DISTINCT value) AS "values"
FROM readings GROUP BY location, parameter, struct_extract("date", 'utc')
HAVING count(DISTINCT reading_id) >= 2
"""


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed readings with repeated measurements removed."""
    return q.dedupe_readings(tables.readings(spark, data_dir))


DEDUPE_READINGS_SQL = f"""
SELECT min(reading_id) AS reading_id,
       arg_min(file_name, reading_id) AS file_name, arg_min(received_at, reading_id) AS received_at,
       {CONTENT}
FROM readings GROUP BY ALL
"""



def normalized_rolling_mean_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour mean per city and pollutant over values in µg/m³.

    Like ``rolling_mean_24h`` but on ``value_ugm3`` of ``unit_normalization``,
    so ppm gas readings no longer mix with µg/m³ ones in one mean; readings
    whose unit cannot be converted are skipped like NULL values.
    """
    return q.normalized_rolling_mean(tables.readings(spark, data_dir))


NORMALIZED_ROLLING_MEAN_24H_SQL = f"""
SELECT reading_id, city, parameter, unit, value, value_ugm3, date_unix,
       round(avg(value_ugm3) OVER (PARTITION BY city, parameter ORDER BY date_unix
             RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW), 9) AS rolling_avg_ugm3
FROM (SELECT *, {EPOCH_SQL} AS date_unix, CASE
        WHEN unit IN ('µg/m³', 'μg/m³', 'ug/m3') THEN value
        WHEN unit = 'ppm' AND parameter = 'no2' THEN value * 1880.0
        WHEN unit = 'ppm' AND parameter = 'o3' THEN value * 1963.0
        WHEN unit = 'ppm' AND parameter = 'co' THEN value * 1145.0
        WHEN unit = 'ppm' AND parameter = 'so2' THEN value * 2620.0 END AS value_ugm3
      FROM readings WHERE {KEPT_POLLUTANTS_SQL}) k
"""


def clean_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct measurement once, with repaired spelling, time, unit, city and country."""
    clean, _ = q.write_clean_measurements(tables.readings(spark, data_dir), work_folder(spark, "clean"))
    return spark.read.parquet(clean)


CLEAN_MEASUREMENTS_SQL = """
WITH a AS (
  SELECT reading_id, location, lower(trim(nfc_normalize(city))) AS city_key, upper(trim(country)) AS country, unit, value,
    replace(lower(regexp_replace(parameter, '^\\s+|\\s+$', '', 'g')), '.', '') AS parameter, struct_extract("date", 'utc') AS u,
    struct_extract(coordinates, 'latitude') AS latitude, struct_extract(coordinates, 'longitude') AS longitude, source_name
  FROM readings),
b AS (SELECT *, CASE
    WHEN regexp_full_match(u, '\\d{4}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d(\\.\\d{3})?Z') THEN TRY_CAST(u AS TIMESTAMPTZ)
    WHEN regexp_full_match(u, '\\d{4}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d\\.\\d{3}[+-]\\d\\d:\\d\\d') THEN TRY_CAST(u AS TIMESTAMPTZ)
    END AS measured_at,
  CASE WHEN unit IN ('µg/m³', 'μg/m³', 'ug/m3') THEN value WHEN unit = 'ppm' THEN value * CASE parameter
    WHEN 'no2' THEN 1880 WHEN 'o3' THEN 1963 WHEN 'co' THEN 1145 END END AS value_ugm3 FROM a)
SELECT min(reading_id) AS reading_id, location, city_key, country, parameter, measured_at, value_ugm3,
  arg_min(struct_pack(x := latitude), reading_id).x AS latitude, arg_min(struct_pack(x := longitude), reading_id).x AS longitude,
  arg_min(struct_pack(x := source_name), reading_id).x AS source_name
FROM b WHERE parameter IN ('o3', 'no2', 'co', 'pm10', 'pm25') AND measured_at IS NOT NULL AND value_ugm3 >= 0
GROUP BY location, city_key, country, parameter, measured_at, value_ugm3
"""
