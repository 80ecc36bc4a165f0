"""SQL fragments shared by the reference SQL of the queries.

The reference SQL states, independently of the DataFrame code, what each
query returns; tests run it with DuckDB over the same Parquet tables
(registered as views under their table names) and compare results.
"""

from __future__ import annotations

from collections.abc import Sequence

from airshed.functions.aqi import INDEX_BANDS, PM10_BANDS, PM25_BANDS

# UTC epoch seconds of date.utc, NULL unless exactly yyyy-MM-ddTHH:mm:ss.SSSZ.
EPOCH_SQL = (
    "CASE WHEN regexp_full_match(struct_extract(\"date\", 'utc'), "
    "'\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}Z') "
    "THEN CAST(epoch(try_strptime(substr(struct_extract(\"date\", 'utc'), 1, 19), "
    "'%Y-%m-%dT%H:%M:%S')) AS BIGINT) END"
)

KEPT_POLLUTANTS_SQL = "parameter IN ('o3', 'no2', 'co', 'pm10', 'pm25')"


def band_case_sql(x: str, bands: Sequence[tuple[float, float]],
                  index: Sequence[tuple[float, float]] = INDEX_BANDS) -> str:
    """``CASE`` expression interpolating ``x`` within the first band holding it."""
    parts = []
    for (lo, hi), (i_lo, i_hi) in zip(bands, index):
        parts.append(
            f"WHEN {x} >= CAST({lo!r} AS DOUBLE) AND {x} <= CAST({hi!r} AS DOUBLE) "
            f"THEN (CAST({i_hi - i_lo!r} AS DOUBLE) / CAST({hi - lo!r} AS DOUBLE)) "
            f"* ({x} - CAST({lo!r} AS DOUBLE)) + CAST({i_lo!r} AS DOUBLE)")
    return "CASE " + " ".join(parts) + " END"


def band_number_sql(x: str, bands: Sequence[tuple[float, float]]) -> str:
    """``CASE`` expression giving the 1-based band of ``x``, 0 when none."""
    parts = [f"WHEN {x} >= CAST({lo!r} AS DOUBLE) AND {x} <= CAST({hi!r} AS DOUBLE) THEN {n}"
             for n, (lo, hi) in enumerate(bands, start=1)]
    return "CASE " + " ".join(parts) + " ELSE 0 END"


def pm25_sql(x: str) -> str:
    return band_case_sql(x, PM25_BANDS)


def pm10_sql(x: str) -> str:
    return band_case_sql(x, PM10_BANDS)


def particulate_band_sql(x: str) -> str:
    return (f"CASE WHEN parameter = 'pm25' THEN {band_number_sql(x, PM25_BANDS)} "
            f"WHEN parameter = 'pm10' THEN {band_number_sql(x, PM10_BANDS)} END")


# Kept readings with timestamp_field, date_unix and the 24-hour rolling mean.
ROLLING_SQL = f"""
WITH kept AS (
  SELECT *, struct_extract("date", 'utc') AS timestamp_field, {EPOCH_SQL} AS date_unix
  FROM readings WHERE {KEPT_POLLUTANTS_SQL}
)
SELECT *, round(avg(value) OVER (PARTITION BY city, parameter ORDER BY date_unix
                 RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW), 9) AS rolling_avg
FROM kept
"""

# The full air quality transform (rolling mean, both indexes, GB/NL/FR rows).
AQI_SQL = f"""
WITH w AS ({ROLLING_SQL})
SELECT *, CASE WHEN parameter = 'pm25' THEN {pm25_sql('rolling_avg')} END AS pm25_aqi,
          CASE WHEN parameter = 'pm10' THEN {pm10_sql('rolling_avg')} END AS pm10_aqi
FROM w WHERE country IN ('GB', 'NL', 'FR')
"""

# Station hourly means: per (location, parameter, hour) over kept, timed rows.
STATION_HOURLY_SQL = f"""
SELECT location, parameter, h, avg(value) AS v FROM (
  SELECT location, parameter, value, CAST(floor(t / 3600) AS BIGINT) AS h FROM (
    SELECT *, {EPOCH_SQL} AS t FROM readings WHERE {KEPT_POLLUTANTS_SQL}) x
  WHERE t IS NOT NULL) y
GROUP BY location, parameter, h HAVING count(value) > 0
"""

# Hourly means per (city, parameter, hour) over kept, timed rows.
CITY_HOURLY_SQL = f"""
SELECT city, parameter, to_timestamp(h * 3600) AS hour, avg(value) AS mean, count(value) AS n
FROM (SELECT city, parameter, value, CAST(floor(t / 3600) AS BIGINT) AS h
      FROM (SELECT *, {EPOCH_SQL} AS t FROM readings WHERE {KEPT_POLLUTANTS_SQL}) x
      WHERE t IS NOT NULL) y
GROUP BY city, parameter, h
"""

CITY_DAILY_SQL = f"""
SELECT city, parameter, day, avg(value) AS mean, min(value) AS min, max(value) AS max,
       count(value) AS n
FROM (SELECT city, parameter, value, CAST(to_timestamp(t) AT TIME ZONE 'UTC' AS DATE) AS day
      FROM (SELECT *, {EPOCH_SQL} AS t FROM readings WHERE {KEPT_POLLUTANTS_SQL}) x
      WHERE t IS NOT NULL) y
GROUP BY city, parameter, day
"""
