"""Queries of the air quality transform over the landed ``readings`` table.

Each query takes ``(spark, data_dir)``, reads the tables it needs from the
data directory and returns a DataFrame.  The ``*_SQL`` constants state the
same result in plain SQL over views named after the tables; tests run them
with DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.aqi import PM10_BANDS, PM25_BANDS, band_interpolate, particulate_band
from airshed.operators import transform as tf
from airshed.operators.series import band_changes
from airshed.plans.sqltext import (AQI_SQL, EPOCH_SQL, KEPT_POLLUTANTS_SQL, ROLLING_SQL,
                                   particulate_band_sql, pm10_sql, pm25_sql)
from airshed.sources import tables

READINGS_COLS = ", ".join(tables.READINGS_COLUMNS)
OUTPUT_COLS = READINGS_COLS + ", timestamp_field, date_unix, rolling_avg, pm25_aqi, pm10_aqi"


def aqi_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """GB, NL and FR readings of the five pollutants with 24-hour mean and AQI."""
    return tf.aqi_transform(tables.readings(spark, data_dir))


AQI_TRANSFORM_SQL = f"SELECT {OUTPUT_COLS} FROM ({AQI_SQL}) a"


def filter_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the five kept pollutants, all columns unchanged."""
    return tf.filter_pollutants(tables.readings(spark, data_dir))


FILTER_POLLUTANTS_SQL = f"SELECT {READINGS_COLS} FROM readings WHERE {KEPT_POLLUTANTS_SQL}"


def extract_utc_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings plus ``timestamp_field`` copied from ``date.utc``."""
    return tf.extract_utc_field(tables.readings(spark, data_dir))


EXTRACT_UTC_FIELD_SQL = (f"SELECT {READINGS_COLS}, struct_extract(\"date\", 'utc') "
                         "AS timestamp_field FROM readings")


def parse_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading's id, UTC time text and whole epoch seconds (or NULL)."""
    return (tf.with_epoch_seconds(tables.readings(spark, data_dir))
            .select("reading_id", "timestamp_field", "date_unix"))


PARSE_EPOCH_SECONDS_SQL = (f"SELECT reading_id, struct_extract(\"date\", 'utc') AS timestamp_field, "
                           f"{EPOCH_SQL} AS date_unix FROM readings")


def rolling_mean_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept readings with the trailing 24-hour mean of their city and pollutant."""
    return tf.rolling_mean_24h(tables.readings(spark, data_dir))


ROLLING_MEAN_24H_SQL = (f"SELECT {READINGS_COLS}, timestamp_field, date_unix, rolling_avg "
                        f"FROM ({ROLLING_SQL}) r")


def band_interpolate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each particulate reading's own value under its pollutant's bands."""
    r = tables.readings(spark, data_dir).filter(F.col("parameter").isin("pm25", "pm10"))
    x = F.col("value")
    aqi = (F.when(F.col("parameter") == "pm25", band_interpolate(x, PM25_BANDS))
           .otherwise(band_interpolate(x, PM10_BANDS)))
    return r.select("reading_id", "parameter", "value", aqi.alias("aqi"))


BAND_INTERPOLATE_SQL = f"""
SELECT reading_id, parameter, value,
       CASE WHEN parameter = 'pm25' THEN {pm25_sql('value')} ELSE {pm10_sql('value')} END AS aqi
FROM readings WHERE parameter IN ('pm25', 'pm10')
"""


def _scored_pollutant(spark: SparkSession, data_dir: str, pollutant: str) -> DataFrame:
    return tf.aqi_columns(tf.rolling_mean_24h(tables.readings(spark, data_dir), [pollutant]))


def score_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 index of every pm25 reading's 24-hour mean, any country."""
    return (_scored_pollutant(spark, data_dir, "pm25")
            .select("reading_id", "city", "date_unix", "rolling_avg", "pm25_aqi"))


SCORE_PM25_SQL = (f"SELECT reading_id, city, date_unix, rolling_avg, {pm25_sql('rolling_avg')} "
                  f"AS pm25_aqi FROM ({ROLLING_SQL}) r WHERE parameter = 'pm25'")


def score_pm10(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM10 index of every pm10 reading's 24-hour mean, any country."""
    return (_scored_pollutant(spark, data_dir, "pm10")
            .select("reading_id", "city", "date_unix", "rolling_avg", "pm10_aqi"))


SCORE_PM10_SQL = (f"SELECT reading_id, city, date_unix, rolling_avg, {pm10_sql('rolling_avg')} "
                  f"AS pm10_aqi FROM ({ROLLING_SQL}) r WHERE parameter = 'pm10'")


def aqi_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed readings of all countries with both particulate index columns."""
    return tf.aqi_columns(tf.rolling_mean_24h(tables.readings(spark, data_dir)))


AQI_COLUMNS_SQL = f"""
SELECT {OUTPUT_COLS} FROM (
  SELECT *, CASE WHEN parameter = 'pm25' THEN {pm25_sql('rolling_avg')} END AS pm25_aqi,
            CASE WHEN parameter = 'pm10' THEN {pm10_sql('rolling_avg')} END AS pm10_aqi
  FROM ({ROLLING_SQL}) r) a
"""


def select_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose country is exactly a (trimmed) code of the country table."""
    return tf.select_countries(tables.readings(spark, data_dir),
                               tables.countries(spark, data_dir))


SELECT_COUNTRIES_SQL = (f"SELECT {READINGS_COLS} FROM readings WHERE country IN "
                        "(SELECT trim(country_code) FROM countries)")


def country_aware_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-hour mean per (country, city, pollutant), all countries."""
    kept = tf.with_epoch_seconds(tf.filter_pollutants(tables.readings(spark, data_dir)))
    return (tf.rolling_mean(kept, keys=("country", "city", "parameter"))
            .select("reading_id", "country", "city", "parameter", "date_unix", "rolling_avg"))


COUNTRY_AWARE_ROLLING_MEAN_SQL = f"""
SELECT reading_id, country, city, parameter, date_unix,
       round(avg(value) OVER (PARTITION BY country, city, parameter ORDER BY date_unix
             RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW), 9) AS rolling_avg
FROM (SELECT *, {EPOCH_SQL} AS date_unix FROM readings WHERE {KEPT_POLLUTANTS_SQL}) k
"""


def _particulate_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """``aqi_transform`` of the particulate rows; means of other pollutants are never computed."""
    return tf.aqi_transform(tables.readings(spark, data_dir), pollutants=("pm25", "pm10"))


def _truncate_to_band_precision(df: DataFrame) -> DataFrame:
    # Exact decimal arithmetic, so 12.3 truncates to 12.3 and not 12.2.
    d = F.col("rolling_avg").cast("decimal(28,9)")
    truncated = (F.when(F.col("parameter") == "pm25", F.floor(d * 10) / 10)
                 .otherwise(F.floor(d))).cast("double")
    return df.withColumn("truncated", truncated)


def gap_free_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Particulate index of the 24-hour mean truncated to the band precision."""
    pm = _particulate_transform(spark, data_dir)
    t = _truncate_to_band_precision(pm)
    x = F.col("truncated")
    aqi = (F.when(F.col("parameter") == "pm25", band_interpolate(x, PM25_BANDS))
           .otherwise(band_interpolate(x, PM10_BANDS)))
    return t.select("reading_id", "parameter", "rolling_avg", "truncated", aqi.alias("aqi"))


GAP_FREE_AQI_SQL = f"""
WITH a AS ({AQI_SQL}),
t AS (SELECT reading_id, parameter, rolling_avg,
        CAST(CASE WHEN parameter = 'pm25'
                  THEN floor(CAST(rolling_avg AS DECIMAL(38,9)) * 10) / 10
                  ELSE floor(CAST(rolling_avg AS DECIMAL(38,9))) END AS DOUBLE) AS truncated
      FROM a WHERE parameter IN ('pm25', 'pm10'))
SELECT reading_id, parameter, rolling_avg, truncated,
       CASE WHEN parameter = 'pm25' THEN {pm25_sql('truncated')} ELSE {pm10_sql('truncated')} END AS aqi
FROM t
"""


def aqi_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Particulate GB/NL/FR rows per (country, parameter, band), band 0 = none."""
    pm = _particulate_transform(spark, data_dir)
    return (pm.groupBy("country", "parameter",
                       particulate_band(F.col("parameter"), F.col("rolling_avg")).alias("band"))
            .agg(F.count(F.lit(1)).alias("rows")))


AQI_BAND_COUNTS_SQL = f"""
SELECT country, parameter, band, count(*) AS rows FROM (
  SELECT country, parameter, CAST(coalesce({particulate_band_sql('rolling_avg')}, 0) AS INTEGER) AS band
  FROM ({AQI_SQL}) a WHERE parameter IN ('pm25', 'pm10')) b
GROUP BY country, parameter, band
"""


def aqi_output_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: output rows, particulate rows, indexed rows and why others lack one."""
    a = aqi_transform(spark, data_dir)
    pm = F.col("parameter").isin("pm25", "pm10")
    idx = F.coalesce(F.col("pm25_aqi"), F.col("pm10_aqi"))
    mean = F.col("rolling_avg")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))
    return a.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        n(pm).alias("pm_rows"),
        n(pm & idx.isNotNull()).alias("indexed"),
        n(pm & mean.isNull()).alias("null_mean"),
        n(pm & (mean < 0)).alias("negative_mean"),
        n(pm & idx.isNull() & mean.isNotNull() & (mean >= 0)).alias("unbanded"),
    )


AQI_OUTPUT_COUNTS_SQL = f"""
SELECT country, count(*) AS rows,
  count(*) FILTER (WHERE parameter IN ('pm25','pm10')) AS pm_rows,
  count(*) FILTER (WHERE parameter IN ('pm25','pm10') AND coalesce(pm25_aqi, pm10_aqi) IS NOT NULL) AS indexed,
  count(*) FILTER (WHERE parameter IN ('pm25','pm10') AND rolling_avg IS NULL) AS null_mean,
  count(*) FILTER (WHERE parameter IN ('pm25','pm10') AND rolling_avg < 0) AS negative_mean,
  count(*) FILTER (WHERE parameter IN ('pm25','pm10') AND coalesce(pm25_aqi, pm10_aqi) IS NULL
                   AND rolling_avg >= 0) AS unbanded
FROM ({AQI_SQL}) a GROUP BY country
"""


def latest_aqi_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per GB/NL/FR city and particulate pollutant: the mean and index at the latest time."""
    pm = (_particulate_transform(spark, data_dir)
          .filter(F.col("date_unix").isNotNull())
          .select("city", "parameter", "date_unix", "rolling_avg",
                  F.coalesce("pm25_aqi", "pm10_aqi").alias("aqi")))
    return latest_per_series(pm)


def latest_per_series(pm: DataFrame) -> DataFrame:
    """Row at the greatest ``date_unix`` per (city, parameter); ties share a mean.

    ``max_by`` with numeric buffers is a partial hash aggregate, so each task
    forwards a single candidate per series and no group is ever gathered
    in one place.
    """
    return (pm.groupBy("city", "parameter")
            .agg(F.max("date_unix").alias("latest_t"),
                 F.max_by("rolling_avg", "date_unix").alias("rolling_avg"),
                 F.max_by("aqi", "date_unix").alias("aqi")))


LATEST_AQI_PER_CITY_SQL = f"""
WITH p AS (SELECT city, parameter, date_unix, rolling_avg, coalesce(pm25_aqi, pm10_aqi) AS aqi
           FROM ({AQI_SQL}) a WHERE parameter IN ('pm25','pm10') AND date_unix IS NOT NULL),
m AS (SELECT city, parameter, max(date_unix) AS latest_t FROM p GROUP BY city, parameter)
SELECT DISTINCT m.city, m.parameter, m.latest_t, p.rolling_avg, p.aqi
FROM m JOIN p ON m.city IS NOT DISTINCT FROM p.city AND m.parameter = p.parameter
             AND m.latest_t = p.date_unix
"""


def band_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds at which a GB/NL/FR city's particulate band differs from the previous second's."""
    pm = (_particulate_transform(spark, data_dir)
          .filter(F.col("date_unix").isNotNull())
          .select("city", "parameter", "date_unix",
                  particulate_band(F.col("parameter"), F.col("rolling_avg")).alias("band")))
    return band_changes(pm)


BAND_CHANGE_ALERTS_SQL = f"""
WITH s AS (SELECT DISTINCT city, parameter, date_unix,
                  CAST(coalesce({particulate_band_sql('rolling_avg')}, 0) AS INTEGER) AS band
           FROM ({AQI_SQL}) a WHERE parameter IN ('pm25','pm10') AND date_unix IS NOT NULL),
l AS (SELECT *, lag(band) OVER (PARTITION BY city, parameter ORDER BY date_unix) AS previous_band FROM s)
SELECT city, parameter, date_unix, previous_band, band FROM l
WHERE previous_band IS NOT NULL AND band <> previous_band
"""


def city_hourly_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per GB/NL/FR city, particulate pollutant and UTC hour: the 24-hour mean and
    index at the hour's last reading, the history behind ``latest_aqi_per_city``."""
    pm = (_particulate_transform(spark, data_dir)
          .filter(F.col("date_unix").isNotNull())
          .withColumn("hour", F.timestamp_seconds(F.floor(F.col("date_unix") / 3600) * 3600)))
    return (pm.withColumn("aqi", F.coalesce("pm25_aqi", "pm10_aqi"))
            .groupBy("city", "parameter", "hour")
            .agg(F.max("date_unix").alias("last_t"),
                 F.max_by("rolling_avg", "date_unix").alias("rolling_avg"),
                 F.max_by("aqi", "date_unix").alias("aqi")))


CITY_HOURLY_AQI_SQL = f"""
WITH p AS (SELECT city, parameter, date_unix, to_timestamp(CAST(floor(date_unix / 3600) * 3600 AS BIGINT)) AS hour,
                  rolling_avg, coalesce(pm25_aqi, pm10_aqi) AS aqi
           FROM ({AQI_SQL}) a WHERE parameter IN ('pm25', 'pm10') AND date_unix IS NOT NULL),
m AS (SELECT city, parameter, hour, max(date_unix) AS last_t FROM p GROUP BY city, parameter, hour)
SELECT DISTINCT m.city, m.parameter, m.hour, m.last_t, p.rolling_avg, p.aqi
FROM m JOIN p ON m.city IS NOT DISTINCT FROM p.city AND m.parameter = p.parameter
             AND m.hour = p.hour AND m.last_t = p.date_unix
"""
