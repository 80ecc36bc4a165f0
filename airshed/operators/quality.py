"""Data-quality checks on landed readings: rejects, spellings, time formats,
units, city naming, late arrivals and repeated measurements.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from airshed.functions.timeparse import epoch_seconds
from airshed.operators.transform import (POLLUTANTS, filter_pollutants, rolling_mean,
                                         with_epoch_seconds)
from airshed.sources.countries import strip_space

CONTENT_COLUMNS = (
    "location", "city", "country", "parameter", "value", "unit", "date", "coordinates",
    "averaging_period", "source_name", "source_type", "mobile", "attribution",
)

# Multiply a ppm reading by these to get µg/m³ (at 25 °C and 1 atm).
PPM_TO_UGM3 = {"no2": 1880.0, "o3": 1963.0, "co": 1145.0, "so2": 2620.0}
# Unit spellings that already mean micrograms per cubic metre.
UGM3_UNITS = ("µg/m³", "μg/m³", "ug/m3")


def quarantine_reason(readings: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check, or NULL for a clean row.

    Checks in order: bad_time, null_value, negative_value, null_city,
    null_country.  Zero is valid and units are not checked.
    """
    t = epoch_seconds(F.col("date").getField("utc"))
    reason = (F.when(t.isNull(), "bad_time")
              .when(F.col("value").isNull(), "null_value")
              .when(F.col("value") < 0, "negative_value")
              .when(F.col("city").isNull(), "null_city")
              .when(F.col("country").isNull(), "null_country"))
    return readings.withColumn("reason", reason)


def write_quarantine(readings: DataFrame, root: str) -> tuple[str, str]:
    """Write the clean table and the rejects table in one pass over the input.

    The tagged rows are written once, partitioned by ``status``, so
    ``<root>/status=clean`` holds the clean rows and ``<root>/status=rejected``
    the rejects with their ``reason``; together they are exactly the input.
    Returns the two table paths (read them with ``clean_rows`` and
    ``rejected_rows``).
    """
    tagged = quarantine_reason(readings).withColumn(
        "status", F.when(F.col("reason").isNull(), "clean").otherwise("rejected"))
    tagged.write.mode("overwrite").partitionBy("status").parquet(root)
    return f"{root}/status=clean", f"{root}/status=rejected"


def clean_rows(spark, root: str) -> DataFrame:
    """The clean table written by ``write_quarantine`` (only its partition is read)."""
    return spark.read.parquet(root).filter(F.col("status") == "clean").drop("status", "reason")


def rejected_rows(spark, root: str) -> DataFrame:
    """The rejects table written by ``write_quarantine``, with each row's reason."""
    return spark.read.parquet(root).filter(F.col("status") == "rejected").drop("status")


def spelled_alike(parameter) -> F.Column:
    """A pollutant code without surrounding space, case and dots."""
    return F.regexp_replace(F.lower(F.regexp_replace(parameter, r"^\s+|\s+$", "")), r"\.", "")


def parameter_spelling_report(readings: DataFrame) -> DataFrame:
    """Parameter texts that name a kept pollutant in another spelling, with row counts."""
    norm = spelled_alike(F.col("parameter"))
    g = readings.groupBy("parameter").agg(F.count(F.lit(1)).alias("rows"))
    return (g.withColumn("norm", norm)
            .filter(F.col("norm").isin(*POLLUTANTS) & (F.col("parameter") != F.col("norm")))
            .select("parameter", "norm", "rows"))


def time_format(utc) -> F.Column:
    """Shape of a UTC time text: missing, ms_z, s_z, offset or other."""
    d = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"
    return (F.when(utc.isNull(), "missing")
            .when(utc.rlike(rf"^{d}\.\d{{3}}Z\z"), "ms_z")
            .when(utc.rlike(rf"^{d}Z\z"), "s_z")
            .when(utc.rlike(rf"^{d}\.\d{{3}}[+-]\d{{2}}:\d{{2}}\z"), "offset")
            .otherwise("other"))


def timestamp_format_audit(readings: DataFrame) -> DataFrame:
    """Rows and files per shape of the UTC time text."""
    f = readings.select(time_format(F.col("date").getField("utc")).alias("format"), "file_name")
    return f.groupBy("format").agg(F.count(F.lit(1)).alias("rows"),
                                   F.countDistinct("file_name").alias("files"))


def local_time_mismatch(readings: DataFrame) -> DataFrame:
    """Readings whose local wall time minus its offset differs from the UTC time."""
    local = F.col("date").getField("local")
    t = epoch_seconds(F.col("date").getField("utc"))
    shaped = local.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}\z")
    wall = F.unix_seconds(F.try_to_timestamp(F.concat(F.substring(local, 1, 19), F.lit("+00:00")),
                                             F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
    sign = F.when(F.substring(local, 20, 1) == "-", -1).otherwise(1)
    offset = sign * (F.substring(local, 21, 2).cast("int") * 3600
                     + F.substring(local, 24, 2).cast("int") * 60)
    diff = (wall - offset - t).cast("long")
    return (readings.filter(t.isNotNull() & shaped)
            .select("reading_id", "country", F.col("date").getField("utc").alias("utc"),
                    local.alias("local"), diff.alias("diff_seconds"))
            .filter(F.col("diff_seconds") != 0))


def ugm3_value() -> F.Column:
    """``value`` in µg/m³: as it is for µg/m³ units, converted for ppm gases, else NULL."""
    v = F.when(F.col("unit").isin(*UGM3_UNITS), F.col("value"))
    for gas, factor in PPM_TO_UGM3.items():
        v = v.when((F.col("unit") == "ppm") & (F.col("parameter") == gas), F.col("value") * factor)
    return v


def unit_normalization(readings: DataFrame) -> DataFrame:
    """``value_ugm3``: µg/m³ values as they are, ppm gases converted, else NULL."""
    return readings.select("reading_id", "parameter", "unit", "value", ugm3_value().alias("value_ugm3"))


def normalized_rolling_mean(readings: DataFrame) -> DataFrame:
    """Trailing 24-hour mean per city and pollutant over values expressed in µg/m³."""
    kept = with_epoch_seconds(filter_pollutants(readings)).withColumn("value_ugm3", ugm3_value())
    return (rolling_mean(kept, value_col="value_ugm3", out_col="rolling_avg_ugm3")
            .select("reading_id", "city", "parameter", "unit", "value", "value_ugm3", "date_unix",
                    "rolling_avg_ugm3"))


def unit_mismatch_report(readings: DataFrame) -> DataFrame:
    """City and pollutant series that mix two or more units."""
    g = (filter_pollutants(readings).groupBy("city", "parameter")
         .agg(F.sort_array(F.collect_set("unit")).alias("units"), F.count(F.lit(1)).alias("rows")))
    return g.filter(F.size("units") >= 2)


@F.pandas_udf(StringType())
def city_key(city: pd.Series) -> pd.Series:
    """NFC-normalised, trimmed, case-folded city name."""
    return city.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().casefold())


def city_name_variants(readings: DataFrame) -> DataFrame:
    """Differently written city names that fold to the same key.

    Rows are first counted per exact city text, so the Python key function
    runs once per distinct name rather than once per reading.
    """
    per_text = (readings.filter(F.col("city").isNotNull())
                .groupBy("city").agg(F.count(F.lit(1)).alias("_n")))
    keyed = per_text.withColumn("city_key", city_key(F.col("city")))
    g = keyed.groupBy("city_key").agg(F.sort_array(F.collect_list("city")).alias("variants"),
                                      F.sum("_n").alias("rows"))
    return g.filter(F.size("variants") >= 2).select("city_key", "variants", "rows")


def city_country_conflicts(readings: DataFrame) -> DataFrame:
    """City names reported under two or more (trimmed, upper-cased) countries."""
    c = readings.filter(F.col("city").isNotNull() & F.col("country").isNotNull())
    per = c.groupBy("city", F.upper(F.trim(F.col("country"))).alias("_c")).agg(
        F.count(F.lit(1)).alias("_n"))
    g = per.groupBy("city").agg(F.sort_array(F.collect_list("_c")).alias("countries"),
                                F.sum("_n").alias("rows"))
    return g.filter(F.size("countries") >= 2)


def late_arrival_report(readings: DataFrame, late_seconds: int = 86400) -> DataFrame:
    """Per landed file: timed rows, rows landed over a day late, rows landed early."""
    t = with_epoch_seconds(readings)
    delay_us = F.unix_micros(F.col("received_at")) - F.col("date_unix") * 1_000_000
    timed = F.col("date_unix").isNotNull()

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))
    return t.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        n(timed).alias("timed_rows"),
        n(timed & (delay_us > late_seconds * 1_000_000)).alias("late_rows"),
        n(timed & (delay_us < 0)).alias("early_rows"),
        F.floor(F.max(delay_us) / 1_000_000).cast("long").alias("max_delay_seconds"))


def duplicate_measurements(readings: DataFrame) -> DataFrame:
    """Measurements (location, parameter, UTC text) carried by two or more reading ids."""
    key = [F.col("location"), F.col("parameter"), F.col("date").getField("utc").alias("utc")]
    g = readings.groupBy(*key).agg(F.countDistinct("reading_id").alias("ids"),
                                   F.countDistinct("file_name").alias("files"),
                                   F.countDistinct("value").alias("values"))
    return g.filter(F.col("ids") >= 2)


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct measurement content, the one with the smallest reading id."""
    first = F.min(F.struct("reading_id", "file_name", "received_at")).alias("_k")
    g = readings.groupBy(*CONTENT_COLUMNS).agg(first)
    return g.select(F.col("_k.reading_id").alias("reading_id"),
                    F.col("_k.file_name").alias("file_name"),
                    F.col("_k.received_at").alias("received_at"), *CONTENT_COLUMNS)


def measurement_instant(utc) -> F.Column:
    """The instant of a UTC time text in any of its three valid forms, with milliseconds."""
    form = time_format(utc)
    text = (F.when(form == "ms_z", F.concat(F.substring(utc, 1, 23), F.lit("+00:00")))
            .when(form == "s_z", F.concat(F.substring(utc, 1, 19), F.lit(".000+00:00")))
            .when(form == "offset", utc))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))


def repaired_measurements(readings: DataFrame) -> DataFrame:
    """Readings with repaired fields and ``reason``, the first thing past repair (NULL if none).

    City names are folded once per distinct text and joined back.
    """
    names = readings.select("city").distinct().withColumn("city_key", city_key(F.col("city")))
    v = F.col("value_ugm3")
    return (readings.join(names, "city", "left")
            .withColumn("parameter", spelled_alike(F.col("parameter")))
            .select("reading_id", "location", "city_key", F.upper(strip_space(F.col("country"))).alias("country"),
                    "parameter", measurement_instant(F.col("date.utc")).alias("measured_at"),
                    ugm3_value().alias("value_ugm3"), F.col("coordinates.latitude").alias("latitude"),
                    F.col("coordinates.longitude").alias("longitude"), "source_name")
            .withColumn("reason", F.when(~F.coalesce(F.col("parameter").isin(*POLLUTANTS), F.lit(False)), "pollutant")
                        .when(F.col("measured_at").isNull(), "time")
                        .when(v.isNull() | F.isnan(v) | (v < 0), "value")))


def write_clean_measurements(readings: DataFrame, root: str) -> tuple[str, str]:
    """Write each distinct measurement once to ``<root>/clean`` and rejects to ``<root>/repaired/status=rejected``.

    All repaired rows are written in one pass over the input; of equal
    measurements the row with the smallest reading id is kept.
    """
    status = F.when(F.col("reason").isNull(), "usable").otherwise("rejected")
    repaired = repaired_measurements(readings).withColumn("status", status)
    repaired.write.mode("overwrite").partitionBy("status").parquet(f"{root}/repaired")
    usable = readings.sparkSession.read.schema(repaired.schema).parquet(f"{root}/repaired").filter("status = 'usable'")
    content = ("location", "city_key", "country", "parameter", "measured_at", "value_ugm3")
    first = F.min(F.struct("reading_id", "latitude", "longitude", "source_name")).alias("_k")
    (usable.groupBy(*content).agg(first)
     .select("_k.reading_id", *content, "_k.latitude", "_k.longitude", "_k.source_name")
     .write.mode("overwrite").parquet(f"{root}/clean"))
    return f"{root}/clean", f"{root}/repaired/status=rejected"
