"""Scoring by the index bands that were in force on a reading's day.

The bands come from a table that users extend when an authority revises them:
``parameter``, ``first_day`` and ``last_day`` (dates, both included, NULL:
open), the concentrations ``low`` to ``high`` and the indexes ``index_low`` to
``index_high``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.aqi import INDEX_BANDS, POLLUTANT_BANDS
from airshed.functions.timeparse import utc_day

BAND_COLUMNS = ("parameter string, first_day date, last_day date, "
                "low double, high double, index_low double, index_high double")


def lasting_bands(spark: SparkSession) -> DataFrame:
    """The library's own bands as a band table, valid on every day."""
    return spark.createDataFrame([(parameter, None, None, *band, *index) for parameter, bands in POLLUTANT_BANDS.items()
                                  for band, index in zip(bands, INDEX_BANDS)], BAND_COLUMNS)


def score_by_dated_bands(df: DataFrame, bands: DataFrame, value: str = "rolling_avg", time: str = "date_unix",
                         out: str = "aqi") -> DataFrame:
    """``df`` with the index of ``value`` under its ``parameter``'s bands of the UTC day of ``time``.

    Where bands overlap, the one that begins lowest counts.  The index is NULL
    without a band, a value or a time.  Bands are laid out for the days that
    occur, so rows meet them by pollutant and day, however many rows one
    pollutant has and however long the table of bands grows.
    """
    rows = df.withColumn("_day", utc_day(F.col(time)))
    days = rows.select("parameter", "_day").distinct()
    valid = (F.coalesce(F.col("first_day") <= F.col("_day"), F.col("_day").isNotNull())
             & F.coalesce(F.col("last_day") >= F.col("_day"), F.col("_day").isNotNull()))
    of_day = (days.join(bands, "parameter").where(valid).groupBy("parameter", "_day")
              .agg(F.sort_array(F.collect_set(F.struct("low", "high", "index_low", "index_high"))).alias("_bands")))
    x = F.col(value)
    band = F.get(F.filter("_bands", lambda b: (x >= b["low"]) & (x <= b["high"])), F.lit(0))
    slope = (band["index_high"] - band["index_low"]) / F.nullif(band["high"] - band["low"], F.lit(0.0))
    score = F.coalesce(slope, F.lit(0.0)) * (x - band["low"]) + band["index_low"]
    return rows.join(of_day, ["parameter", "_day"], "left").select(*(F.col(f"`{c}`") for c in df.columns), score.alias(out))
