"""Report queries over the landed readings: means, rankings, profiles and
time-series checks.  Each takes ``(spark, data_dir)``; ``*_SQL`` constants
state the same results in SQL for comparison in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import aggregates as agg
from airshed.operators import series
from airshed.plans.sqltext import (CITY_DAILY_SQL, CITY_HOURLY_SQL, EPOCH_SQL,
                                   KEPT_POLLUTANTS_SQL, STATION_HOURLY_SQL, pm10_sql, pm25_sql)
from airshed.sources import tables


def hourly_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean and count per city and pollutant."""
    return agg.hourly_city_means(tables.readings(spark, data_dir))


HOURLY_CITY_MEANS_SQL = CITY_HOURLY_SQL


def daily_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean, minimum, maximum and count per city and pollutant."""
    return agg.daily_city_means(tables.readings(spark, data_dir))


DAILY_CITY_MEANS_SQL = CITY_DAILY_SQL


def city_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily particulate index per city with its dominant pollutant."""
    return agg.city_daily_aqi(agg.daily_city_means(tables.readings(spark, data_dir)))


CITY_DAILY_AQI_SQL = f"""
WITH d AS ({CITY_DAILY_SQL}),
p AS (SELECT city, day,
        max(CASE WHEN parameter = 'pm25' THEN {pm25_sql('mean')} END) AS pm25_aqi,
        max(CASE WHEN parameter = 'pm10' THEN {pm10_sql('mean')} END) AS pm10_aqi
      FROM d WHERE parameter IN ('pm25', 'pm10') GROUP BY city, day)
SELECT city, day, pm25_aqi, pm10_aqi,
  CASE WHEN pm10_aqi IS NULL OR pm25_aqi >= pm10_aqi THEN pm25_aqi ELSE pm10_aqi END AS aqi,
  CASE WHEN pm10_aqi IS NULL OR pm25_aqi >= pm10_aqi THEN 'pm25' ELSE 'pm10' END AS dominant
FROM p WHERE pm25_aqi IS NOT NULL OR pm10_aqi IS NOT NULL
"""


def exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """City days with a mean PM2.5 above 35.4."""
    return agg.exceedance_days(agg.daily_city_means(tables.readings(spark, data_dir)))


EXCEEDANCE_DAYS_SQL = (f"SELECT city, day, mean, n FROM ({CITY_DAILY_SQL}) d "
                       "WHERE parameter = 'pm25' AND mean > 35.4")


def top_polluted_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten cities with the highest mean PM2.5."""
    return agg.top_polluted_cities(tables.readings(spark, data_dir))


TOP_POLLUTED_CITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY mean DESC, city) AS INTEGER) AS rank, city, mean, n FROM (
  SELECT city, avg(value) AS mean, count(value) AS n FROM readings
  WHERE parameter = 'pm25' AND city IS NOT NULL AND value IS NOT NULL GROUP BY city) c
ORDER BY mean DESC, city LIMIT 10
"""


def latest_reading_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest measurement of each pollutant at each station."""
    return agg.latest_reading_per_location(tables.readings(spark, data_dir))


LATEST_READING_PER_LOCATION_SQL = f"""
WITH t AS (SELECT location, parameter, reading_id, value, {EPOCH_SQL} AS t
           FROM readings WHERE {KEPT_POLLUTANTS_SQL}),
k AS (SELECT * FROM t WHERE t IS NOT NULL),
m AS (SELECT location, parameter, max(t) AS latest_t FROM k GROUP BY location, parameter),
a AS (SELECT m.location, m.parameter, m.latest_t, k.reading_id, k.value
      FROM m JOIN k ON m.location IS NOT DISTINCT FROM k.location AND m.parameter = k.parameter
                    AND m.latest_t = k.t)
SELECT location, parameter, latest_t,
       arg_max(value, (reading_id, coalesce(value, -1e308))) AS value, count(*) AS rows_at_latest
FROM a GROUP BY location, parameter, latest_t
"""


def country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 by city, by country and overall."""
    return agg.country_rollup(tables.readings(spark, data_dir))


COUNTRY_ROLLUP_SQL = """
WITH p AS (SELECT country, city, value FROM readings WHERE parameter = 'pm25' AND value IS NOT NULL)
SELECT 'city' AS level, country, city, avg(value) AS mean, count(*) AS rows FROM p GROUP BY country, city
UNION ALL SELECT 'country', country, NULL, avg(value), count(*) FROM p GROUP BY country
UNION ALL SELECT 'all', NULL, NULL, avg(value), count(*) FROM p
"""


def pollutant_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per city hour with the five pollutants' means side by side."""
    return agg.pollutant_pivot(agg.hourly_city_means(tables.readings(spark, data_dir)))


POLLUTANT_PIVOT_SQL = f"""
SELECT city, hour,
  max(CASE WHEN parameter = 'pm25' THEN mean END) AS pm25,
  max(CASE WHEN parameter = 'pm10' THEN mean END) AS pm10,
  max(CASE WHEN parameter = 'no2' THEN mean END) AS no2,
  max(CASE WHEN parameter = 'o3' THEN mean END) AS o3,
  max(CASE WHEN parameter = 'co' THEN mean END) AS co
FROM ({CITY_HOURLY_SQL}) h GROUP BY city, hour
"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 by country, weekday and hour of day (UTC)."""
    return agg.weekday_hour_profile(tables.readings(spark, data_dir))


WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT country, CAST(isodow(to_timestamp(t) AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(to_timestamp(t) AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       avg(value) AS mean, count(*) AS n
FROM (SELECT country, value, {EPOCH_SQL} AS t FROM readings WHERE parameter = 'pm25') x
WHERE t IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""


def rolling_7day_city_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day running mean of daily PM2.5 per city."""
    return agg.rolling_7day_city_mean(agg.daily_city_means(tables.readings(spark, data_dir)))


ROLLING_7DAY_CITY_MEAN_SQL = f"""
SELECT city, day,
  avg(mean) OVER (PARTITION BY city ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS mean7,
  count(mean) OVER (PARTITION BY city ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS days
FROM ({CITY_DAILY_SQL}) d WHERE parameter = 'pm25' AND mean IS NOT NULL
"""


def source_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each country's readings per source network."""
    return agg.source_contribution(tables.readings(spark, data_dir))


SOURCE_CONTRIBUTION_SQL = """
SELECT country, source_name, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM readings GROUP BY country, source_name
"""


def attribution_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations and rows crediting each attribution name."""
    return agg.attribution_counts(tables.readings(spark, data_dir))


ATTRIBUTION_COUNTS_SQL = """
WITH n AS (SELECT row_number() OVER () AS rid, location, attribution FROM readings),
e AS (SELECT DISTINCT rid, location, struct_extract(a, 'name') AS name
      FROM (SELECT rid, location, unnest(attribution) AS a FROM n) u
      WHERE struct_extract(a, 'name') IS NOT NULL)
SELECT name, count(DISTINCT location) AS locations, count(*) AS rows FROM e GROUP BY name
"""


def spatial_grid_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean PM2.5 per half-degree grid cell."""
    return agg.spatial_grid_means(tables.readings(spark, data_dir))


SPATIAL_GRID_MEANS_SQL = f"""
WITH p AS (SELECT *, {EPOCH_SQL} AS t FROM readings WHERE parameter = 'pm25')
SELECT floor(struct_extract(coordinates, 'latitude') / 0.5) * 0.5 AS cell_lat,
       floor(struct_extract(coordinates, 'longitude') / 0.5) * 0.5 AS cell_lon,
       CAST(to_timestamp(t) AT TIME ZONE 'UTC' AS DATE) AS day,
       avg(value) AS mean, count(*) AS n, count(DISTINCT location) AS locations
FROM p WHERE t IS NOT NULL AND value IS NOT NULL
  AND struct_extract(coordinates, 'latitude') IS NOT NULL
  AND struct_extract(coordinates, 'longitude') IS NOT NULL
GROUP BY ALL
"""


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the month's hours each station reported each pollutant."""
    return series.station_coverage(tables.readings(spark, data_dir))


STATION_COVERAGE_SQL = f"""
SELECT location, parameter, count(*) AS hours, count(*) / 744.0 AS coverage
FROM ({STATION_HOURLY_SQL}) s GROUP BY location, parameter
"""


def data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps longer than three hours in each station's pollutant record."""
    return series.data_gaps(tables.readings(spark, data_dir))


DATA_GAPS_SQL = f"""
WITH s AS (SELECT location, parameter, h,
                  lead(h) OVER (PARTITION BY location, parameter ORDER BY h) AS h2
           FROM ({STATION_HOURLY_SQL}) x)
SELECT location, parameter, to_timestamp(h * 3600) AS gap_start, to_timestamp(h2 * 3600) AS gap_end,
       h2 - h AS gap_hours FROM s WHERE h2 - h > 3
"""

STATION_HOURLY_ROUNDED_SQL = f"SELECT location, parameter, h, round(v, 9) AS v FROM ({STATION_HOURLY_SQL}) s0"


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of six or more hours with an identical station hourly mean."""
    return series.stuck_sensor_runs(tables.readings(spark, data_dir))


STUCK_SENSOR_RUNS_SQL = f"""
WITH s AS ({STATION_HOURLY_ROUNDED_SQL}),
l AS (SELECT *, CASE WHEN lag(h) OVER w IS NULL OR h <> lag(h) OVER w + 1 OR v <> lag(v) OVER w
                     THEN 1 ELSE 0 END AS st
      FROM s WINDOW w AS (PARTITION BY location, parameter ORDER BY h)),
r AS (SELECT *, sum(st) OVER (PARTITION BY location, parameter ORDER BY h
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM l)
SELECT location, parameter, to_timestamp(min(h) * 3600) AS run_start,
       to_timestamp(max(h) * 3600) AS run_end, count(*) AS hours, min(v) AS value
FROM r GROUP BY location, parameter, run HAVING count(*) >= 6
"""


def spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station hours jumping to over ten times the previous reported hour."""
    return series.spike_detection(tables.readings(spark, data_dir))


SPIKE_DETECTION_SQL = f"""
WITH s AS (SELECT *, lag(v) OVER (PARTITION BY location, parameter ORDER BY h) AS previous_value
           FROM ({STATION_HOURLY_ROUNDED_SQL}) x)
SELECT location, parameter, to_timestamp(h * 3600) AS hour, v AS value, previous_value
FROM s WHERE v > 10 * previous_value AND v >= 100 AND previous_value > 0
"""


def gap_fill_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station hourly means with short holes filled by linear interpolation."""
    return series.gap_fill_interpolation(tables.readings(spark, data_dir))


GAP_FILL_INTERPOLATION_SQL = f"""
WITH s AS (SELECT *, lead(h) OVER w AS h2, lead(v) OVER w AS v2
           FROM ({STATION_HOURLY_ROUNDED_SQL}) x WINDOW w AS (PARTITION BY location, parameter ORDER BY h))
SELECT location, parameter, to_timestamp(h * 3600) AS hour, v AS value, false AS filled FROM s
UNION ALL
SELECT location, parameter, to_timestamp(hf * 3600), v + (v2 - v) * (hf - h) / (h2 - h), true
FROM (SELECT *, unnest(range(h + 1, h2)) AS hf FROM s WHERE h2 - h BETWEEN 2 AND 4) f
"""


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 station hours far above the median of their city's other stations."""
    return series.neighbour_outliers(tables.readings(spark, data_dir))


NEIGHBOUR_OUTLIERS_SQL = f"""
WITH sc AS (SELECT location, min(city) AS city FROM (
              SELECT location, city, {EPOCH_SQL} AS t FROM readings
              WHERE parameter = 'pm25' AND value IS NOT NULL) x
            WHERE t IS NOT NULL GROUP BY location HAVING min(city) IS NOT NULL),
s AS (SELECT x.location, sc.city, x.h, x.v FROM ({STATION_HOURLY_ROUNDED_SQL}) x
      JOIN sc ON x.location IS NOT DISTINCT FROM sc.location WHERE x.parameter = 'pm25'),
m AS (SELECT city, h, median(v) AS median FROM s GROUP BY city, h HAVING count(*) >= 3)
SELECT s.city, to_timestamp(s.h * 3600) AS hour, s.location, s.v AS value, m.median
FROM s JOIN m ON s.city = m.city AND s.h = m.h WHERE s.v > 3 * m.median + 10
"""


def ozone_8h_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maximum 8-hour running ozone mean per city."""
    return series.ozone_8h_daily_max(tables.readings(spark, data_dir))


OZONE_8H_DAILY_MAX_SQL = f"""
WITH h AS (SELECT city, CAST(epoch(hour) / 3600 AS BIGINT) AS h, mean FROM ({CITY_HOURLY_SQL}) x
           WHERE parameter = 'o3' AND mean IS NOT NULL),
m AS (SELECT city, h,
        avg(mean) OVER (PARTITION BY city ORDER BY h RANGE BETWEEN 7 PRECEDING AND CURRENT ROW) AS mean8,
        count(mean) OVER (PARTITION BY city ORDER BY h RANGE BETWEEN 7 PRECEDING AND CURRENT ROW) AS k
      FROM h)
SELECT city, CAST(to_timestamp(h * 3600) AT TIME ZONE 'UTC' AS DATE) AS day, max(mean8) AS max_8h,
       count(*) AS valid_hours
FROM m WHERE k >= 6 GROUP BY ALL
"""


def pm25_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly PM2.5 NowCast per city with its index."""
    return series.pm25_nowcast(tables.readings(spark, data_dir))


PM25_NOWCAST_SQL = f"""
WITH h AS (SELECT city, CAST(floor(t / 3600) AS BIGINT) AS h, avg(value) AS c
           FROM (SELECT city, value, {EPOCH_SQL} AS t FROM readings
                 WHERE parameter = 'pm25' AND NOT (value < 0)) x
           WHERE t IS NOT NULL GROUP BY ALL HAVING avg(value) IS NOT NULL),
f AS (SELECT a.city, a.h, b.h AS hb, a.h - b.h + 1 AS i, b.c
      FROM h a JOIN h b ON a.city IS NOT DISTINCT FROM b.city AND b.h BETWEEN a.h - 11 AND a.h),
g AS (SELECT city, h, count(*) FILTER (WHERE i <= 3) AS recent,
        CASE WHEN max(c) = 0 THEN 1.0 ELSE min(c) / max(c) END AS r FROM f GROUP BY city, h),
n AS (SELECT f.city, f.h, sum(pow(greatest(g.r, 0.5), f.i - 1) * f.c) / sum(pow(greatest(g.r, 0.5), f.i - 1)) AS nowcast
      FROM f JOIN g ON f.city IS NOT DISTINCT FROM g.city AND f.h = g.h WHERE g.recent >= 2 GROUP BY f.city, f.h)
SELECT city, to_timestamp(h * 3600) AS hour, nowcast, {pm25_sql('nowcast')} AS aqi FROM n
"""


def pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of hourly PM2.5 and PM10 per city."""
    return series.pollutant_correlation(tables.readings(spark, data_dir))


POLLUTANT_CORRELATION_SQL = f"""
WITH p AS (SELECT city, hour, max(CASE WHEN parameter = 'pm25' THEN mean END) AS x,
                  max(CASE WHEN parameter = 'pm10' THEN mean END) AS y
           FROM ({CITY_HOURLY_SQL}) h WHERE mean IS NOT NULL GROUP BY city, hour)
SELECT city, count(*) AS hours, corr(x, y) AS corr FROM p WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY city HAVING count(*) >= 24 AND var_pop(x) > 0 AND var_pop(y) > 0
"""


def daily_max_hourly_no2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest hourly NO2 mean per city and UTC day, and the first hour reaching it."""
    return agg.daily_max_hourly(tables.readings(spark, data_dir), "no2")


DAILY_MAX_HOURLY_NO2_SQL = f"""
WITH h AS (SELECT city, hour, mean, CAST(hour AT TIME ZONE 'UTC' AS DATE) AS day
           FROM ({CITY_HOURLY_SQL}) x WHERE parameter = 'no2' AND mean IS NOT NULL)
SELECT city, day, max(mean) AS max_mean, arg_min(hour, (-mean, hour)) AS max_hour, count(*) AS hours
FROM h GROUP BY city, day
"""


def station_uptime_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported share of station-hours per source network and day, to see which network drops out."""
    return agg.station_uptime_by_source(tables.readings(spark, data_dir), "2025-03-10", "2025-04-09")


STATION_UPTIME_BY_SOURCE_SQL = f"""
WITH r AS (SELECT source_name, location, CASE WHEN value IS NOT NULL THEN t // 3600 END AS h
           FROM (SELECT *, {EPOCH_SQL} AS t FROM readings WHERE {KEPT_POLLUTANTS_SQL}) x),
s AS (SELECT source_name, count(*) AS stations FROM (SELECT DISTINCT source_name, location FROM r) GROUP BY 1),
d AS (SELECT CAST(unnest(range(DATE '2025-03-10', DATE '2025-04-10', INTERVAL 1 DAY)) AS DATE) AS day),
n AS (SELECT source_name, CAST(to_timestamp(h * 3600) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS hours
      FROM (SELECT DISTINCT * FROM r WHERE h IS NOT NULL) GROUP BY ALL)
SELECT s.source_name, d.day, stations, coalesce(hours, 0) AS reported_hours, coalesce(hours, 0) / (24 * stations) AS uptime
FROM s CROSS JOIN d LEFT JOIN n ON n.source_name IS NOT DISTINCT FROM s.source_name AND n.day = d.day
"""


def daily_index_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each city day's particulate mean and index changed as files landed."""
    return agg.daily_index_revisions(tables.readings(spark, data_dir))


DAILY_INDEX_REVISIONS_SQL = f"""
WITH r AS (SELECT city, parameter, CAST(to_timestamp(t) AT TIME ZONE 'UTC' AS DATE) AS day, received_at, value
           FROM (SELECT *, {EPOCH_SQL} AS t FROM readings WHERE parameter IN ('pm25', 'pm10')) x WHERE t IS NOT NULL),
v AS (SELECT DISTINCT city, parameter, day, received_at AS known_at FROM r),
m AS (SELECT v.city, v.parameter, v.day, v.known_at, round(avg(r.value), 9) AS mean, count(r.value) AS n
      FROM v JOIN r ON r.city IS NOT DISTINCT FROM v.city AND r.parameter = v.parameter AND r.day = v.day
        AND r.received_at <= v.known_at GROUP BY ALL)
SELECT city, parameter, day, row_number() OVER (PARTITION BY city, parameter, day ORDER BY known_at) AS version,
  known_at, mean, n, CASE parameter WHEN 'pm25' THEN {pm25_sql('mean')} ELSE {pm10_sql('mean')} END AS aqi
FROM m
"""
