"""Grouped summaries of measurements: hourly and daily means, rankings,
roll-ups, pivots and shares.

All of them are declarative ``groupBy`` aggregations, so Spark aggregates
partially inside each task before shuffling (one row per group and task),
and a hot city or station never sends its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.aqi import particulate_index, pm10_index, pm25_index
from airshed.functions.timeparse import SECONDS_PER_HOUR, day_number, hour_number, utc_day
from airshed.operators.transform import filter_pollutants, with_epoch_seconds

PARTICULATES = ("pm25", "pm10")


def timed_kept(readings: DataFrame) -> DataFrame:
    """Kept-pollutant readings with a parseable time ``t`` (epoch seconds)."""
    return (with_epoch_seconds(filter_pollutants(readings))
            .withColumnRenamed("date_unix", "t")
            .filter(F.col("t").isNotNull()))


def hourly_means(readings: DataFrame, key: str = "city") -> DataFrame:
    """Mean and count of non-NULL values per (``key``, parameter, UTC hour).

    ``hour`` is the hour start as a TIMESTAMP; ``h`` is the hour number.
    """
    t = timed_kept(readings)
    return (t.groupBy(key, "parameter", hour_number(F.col("t")).alias("h"))
            .agg(F.avg("value").alias("mean"), F.count("value").alias("n"))
            .withColumn("hour", F.timestamp_seconds(F.col("h") * SECONDS_PER_HOUR)))


def hourly_city_means(readings: DataFrame) -> DataFrame:
    return hourly_means(readings).select("city", "parameter", "hour", "mean", "n")


def daily_city_means(readings: DataFrame) -> DataFrame:
    """Mean, min, max and count of non-NULL values per (city, parameter, UTC day)."""
    t = timed_kept(readings)
    return (t.groupBy("city", "parameter", utc_day(F.col("t")).alias("day"))
            .agg(F.avg("value").alias("mean"), F.min("value").alias("min"),
                 F.max("value").alias("max"), F.count("value").alias("n")))


def city_daily_aqi(daily: DataFrame) -> DataFrame:
    """Daily particulate index per city and the pollutant that sets it (pm25 on ties)."""
    pm = daily.filter(F.col("parameter").isin(*PARTICULATES))
    per_day = pm.groupBy("city", "day").agg(
        F.max(F.when(F.col("parameter") == "pm25", pm25_index(F.col("mean")))).alias("pm25_aqi"),
        F.max(F.when(F.col("parameter") == "pm10", pm10_index(F.col("mean")))).alias("pm10_aqi"))
    a25, a10 = F.col("pm25_aqi"), F.col("pm10_aqi")
    return (per_day.filter(a25.isNotNull() | a10.isNotNull())
            .withColumn("aqi", F.greatest(a25, a10))
            .withColumn("dominant",
                        F.when(a10.isNull() | (a25.isNotNull() & (a25 >= a10)), F.lit("pm25"))
                        .otherwise(F.lit("pm10"))))


def exceedance_days(daily: DataFrame, limit: float = 35.4) -> DataFrame:
    """City days whose mean PM2.5 is above ``limit`` (the top of index band 2)."""
    return (daily.filter((F.col("parameter") == "pm25") & (F.col("mean") > limit))
            .select("city", "day", "mean", "n"))


def top_polluted_cities(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with the highest mean PM2.5 (ties by city text).

    The limit is the feature here (a top-k report): Spark keeps the best
    ``k`` per task and merges them, so no full sort is needed.
    """
    per_city = (readings.filter((F.col("parameter") == "pm25") & F.col("city").isNotNull()
                                & F.col("value").isNotNull())
                .groupBy("city").agg(F.avg("value").alias("mean"), F.count("value").alias("n")))
    top = per_city.orderBy(F.col("mean").desc(), F.col("city").asc()).limit(k)
    w = Window.orderBy(F.col("mean").desc(), F.col("city").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "city", "mean", "n")


def latest_reading_per_location(readings: DataFrame) -> DataFrame:
    """Latest time, its value and the number of rows at that time per station and pollutant.

    Two hash aggregations with numeric buffers instead of a window: first
    per exact second (rows, and the value of the greatest reading id; rows
    sharing a reading id are copies), then the greatest second per station,
    carrying that second's row count and value.
    """
    t = timed_kept(readings)
    per_second = (t.groupBy("location", "parameter", "t")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.max_by("value", "reading_id").alias("value")))
    return (per_second.groupBy("location", "parameter")
            .agg(F.max("t").alias("latest_t"), F.max_by("value", "t").alias("value"),
                 F.max_by("rows", "t").alias("rows_at_latest")))


def country_rollup(readings: DataFrame) -> DataFrame:
    """Mean PM2.5 per (country, city), per country and overall, in one roll-up."""
    pm = readings.filter((F.col("parameter") == "pm25") & F.col("value").isNotNull())
    g = pm.rollup("country", "city").agg(F.avg("value").alias("mean"),
                                         F.count(F.lit(1)).alias("rows"),
                                         F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "country")
             .otherwise("all"))
    return g.select(level.alias("level"), "country", "city", "mean", "rows")


def pollutant_pivot(hourly: DataFrame) -> DataFrame:
    """One row per (city, hour) with the five pollutants' means side by side."""
    names = ["pm25", "pm10", "no2", "o3", "co"]
    return (hourly.groupBy("city", "hour").pivot("parameter", names)
            .agg(F.first("mean", ignorenulls=True))
            .select("city", "hour", *names))


def weekday_hour_profile(readings: DataFrame) -> DataFrame:
    """Mean PM2.5 per (country, UTC weekday 1=Monday..7, UTC hour of day)."""
    t = (with_epoch_seconds(readings.filter(F.col("parameter") == "pm25"))
         .filter(F.col("date_unix").isNotNull() & F.col("value").isNotNull()))
    d = day_number(F.col("date_unix"))
    weekday = (F.pmod(d + 3, F.lit(7)) + 1).cast("int")  # 1970-01-01 was a Thursday
    hod = F.pmod(hour_number(F.col("date_unix")), F.lit(24)).cast("int")
    return (t.groupBy("country", weekday.alias("weekday"), hod.alias("hour_of_day"))
            .agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n")))


def rolling_7day_city_mean(daily: DataFrame) -> DataFrame:
    """Mean of the daily PM2.5 means of the last seven days (those that exist)."""
    d = daily.filter((F.col("parameter") == "pm25") & F.col("mean").isNotNull())
    d = d.withColumn("_d", F.unix_date(F.col("day")))
    w = Window.partitionBy("city").orderBy("_d").rangeBetween(-6, 0)
    return d.select("city", "day", F.avg("mean").over(w).alias("mean7"),
                    F.count("mean").over(w).alias("days"))


def source_contribution(readings: DataFrame) -> DataFrame:
    """Rows per (country, source network) and their share of the country's rows."""
    g = readings.groupBy("country", "source_name").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("country"))
    return g.withColumn("share", F.col("rows") / total)


def attribution_counts(readings: DataFrame) -> DataFrame:
    """Stations and rows crediting each attribution name (once per row)."""
    names = F.array_distinct(F.filter(F.transform("attribution", lambda a: a["name"]),
                                      lambda n: n.isNotNull()))
    e = readings.select("location", F.explode(names).alias("name"))
    return e.groupBy("name").agg(F.countDistinct("location").alias("locations"),
                                 F.count(F.lit(1)).alias("rows"))


def spatial_grid_means(readings: DataFrame, cell: float = 0.5) -> DataFrame:
    """Daily mean PM2.5 per ``cell``-degree latitude/longitude grid cell."""
    t = (with_epoch_seconds(readings.filter(F.col("parameter") == "pm25"))
         .filter(F.col("date_unix").isNotNull() & F.col("value").isNotNull()
                 & F.col("coordinates.latitude").isNotNull()
                 & F.col("coordinates.longitude").isNotNull()))
    lat = (F.floor(F.col("coordinates.latitude") / cell) * cell).cast("double")
    lon = (F.floor(F.col("coordinates.longitude") / cell) * cell).cast("double")
    return (t.groupBy(lat.alias("cell_lat"), lon.alias("cell_lon"),
                      utc_day(F.col("date_unix")).alias("day"))
            .agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n"),
                 F.countDistinct("location").alias("locations")))


def daily_max_hourly(readings: DataFrame, pollutant: str) -> DataFrame:
    """Per city and UTC day: the highest hourly mean of ``pollutant``, the first
    hour that reaches it, and the number of hours with a mean."""
    h = (hourly_means(readings).filter((F.col("parameter") == pollutant) & F.col("mean").isNotNull())
         .withColumn("day", utc_day(F.col("h") * SECONDS_PER_HOUR)))
    top = F.max(F.struct(F.col("mean"), (-F.col("h")).alias("_neg_h"))).alias("_m")
    return (h.groupBy("city", "day").agg(top, F.count(F.lit(1)).alias("hours"))
            .select("city", "day", F.col("_m.mean").alias("max_mean"),
                    F.timestamp_seconds(-F.col("_m._neg_h") * SECONDS_PER_HOUR).alias("max_hour"),
                    "hours"))


def station_uptime_by_source(readings: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Share of station-hours that each source network reported on each UTC day.

    A station is a (source, location).  All days from ``first_day`` to
    ``last_day`` are listed, also those on which a network was silent.
    """
    t = with_epoch_seconds(filter_pollutants(readings))
    hour = F.when(F.col("value").isNotNull(), hour_number(F.col("date_unix")))
    seen = t.select("source_name", "location", hour.alias("h")).distinct()
    days = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    stations = (seen.select("source_name", "location").distinct().groupBy("source_name")
                .agg(F.count(F.lit(1)).alias("stations")).withColumn("day", F.explode(days)))
    hours = (seen.filter(F.col("h").isNotNull())
             .groupBy(F.col("source_name").alias("_s"), utc_day(F.col("h") * SECONDS_PER_HOUR).alias("_d"))
             .agg(F.count(F.lit(1)).alias("_n")))
    joined = stations.join(hours, F.col("source_name").eqNullSafe(F.col("_s")) & (F.col("day") == F.col("_d")), "left")
    reported = F.coalesce("_n", F.lit(0))
    return joined.select("source_name", "day", "stations", reported.alias("reported_hours"),
                         (reported / (24 * F.col("stations"))).alias("uptime"))


def daily_index_revisions(readings: DataFrame) -> DataFrame:
    """Particulate mean and index of each city day after every landing that added to it.

    Readings are first summed per landing time, so the running totals go over
    one row for each file of a day.
    """
    t = timed_kept(readings.filter(F.col("parameter").isin(*PARTICULATES)))
    group = ("city", "parameter", "day")
    landed = (t.groupBy("city", "parameter", utc_day(F.col("t")).alias("day"), F.col("received_at").alias("known_at"))
              .agg(F.sum("value").alias("_s"), F.count("value").alias("_c")))
    w = Window.partitionBy(*group).orderBy("known_at")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    n = F.sum("_c").over(so_far)
    versions = landed.select(*group, F.row_number().over(w).cast("long").alias("version"), "known_at",
                             F.when(n > 0, F.round(F.sum("_s").over(so_far) / n, 9)).alias("mean"), n.alias("n"))
    return versions.withColumn("aqi", particulate_index(F.col("parameter"), F.col("mean")))
