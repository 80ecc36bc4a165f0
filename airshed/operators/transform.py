"""The air quality transform: pollutant filter, time parsing, trailing 24-hour
mean per city and pollutant, particulate index and country selection.

Every step is a ``DataFrame -> DataFrame`` function so callers can compose
them with ``DataFrame.transform``.  ``aqi_transform`` chains them in the
order that decides the results: the mean is taken over every country's rows
and countries are selected only afterwards, so same-named cities in other
countries share a mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.aqi import pm10_index, pm25_index
from airshed.functions.timeparse import SECONDS_PER_DAY, epoch_seconds
from airshed.sources.countries import strip_space

# Pollutants the air quality work keeps (exact, case-sensitive codes).
POLLUTANTS = ("o3", "no2", "co", "pm10", "pm25")
# Countries whose rows are written (exact, case-sensitive codes).
COUNTRIES = ("GB", "NL", "FR")
SERIES_KEYS = ("city", "parameter")
WINDOW_SECONDS = SECONDS_PER_DAY
MEAN_DECIMALS = 9


def filter_pollutants(df: DataFrame, names: Sequence[str] = POLLUTANTS) -> DataFrame:
    """Rows whose ``parameter`` is exactly one of ``names``; NULL is dropped."""
    return df.filter(F.col("parameter").isin(list(names)))


def extract_utc_field(df: DataFrame) -> DataFrame:
    """Copy ``date.utc`` as stored into ``timestamp_field``; ``date`` stays."""
    return df.withColumn("timestamp_field", F.col("date").getField("utc"))


def with_epoch_seconds(df: DataFrame) -> DataFrame:
    """Add ``timestamp_field`` and ``date_unix`` (UTC epoch seconds or NULL)."""
    return extract_utc_field(df).withColumn(
        "date_unix", epoch_seconds(F.col("timestamp_field")))


def null_safe_keys(left: str, right: str, keys: Sequence[str]) -> Column:
    """``left.k <=> right.k`` for every key, over two aliased DataFrames."""
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def rolling_mean(df: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                 time_col: str = "date_unix", value_col: str = "value",
                 seconds: int = WINDOW_SECONDS, out_col: str = "rolling_avg",
                 decimals: int = MEAN_DECIMALS) -> DataFrame:
    """Add the trailing mean of ``value_col`` over ``[t - seconds, t]`` per series.

    Semantics: a series is the rows with equal ``keys`` (NULL is a key value
    of its own); the frame is closed at both ends, so rows of one second
    share a mean; NULL values are skipped; rows with a NULL time average
    only with each other; the mean is rounded to ``decimals`` places.

    Plan, built to hold under heavy key skew (one city may carry a large
    share of all rows):

    1. Pre-aggregate ``sum`` and ``count`` per (series, second).  This is a
       partial (map-side) aggregation, so only one small row per series and
       second is shuffled.
    2. Put those per-second rows in buckets as long as the frame: each in the
       bucket of its own time and, as look-back only, in the next one.  A
       frame that ends at ``t`` is the bucket's rows up to ``t`` and the rest
       of the look-back from ``t - seconds`` on, so two running sums, one
       from each end, give every mean.  Their cost is linear in the seconds,
       nothing is subtracted, and a window partition is bounded to two
       buckets of one series, however hot the series is.
    3. Join the per-second means back to the rows on (series, second) with
       null-safe equality.  The means are unique and narrow, so each task
       hashes its share of them and streams the wide rows past, which are
       neither sorted nor spilled.

    Steps 2 and 3 share one partitioning: by bucket and all keys but the last,
    so by place and day if the last key is the pollutant.  The means stay where
    they were made, and the wide rows of a place travel next to each other,
    where their repeated texts compress better.
    """
    keys = list(keys)
    t = F.col(time_col)
    per_second = (df.groupBy(*keys, time_col)
                  .agg(F.sum(value_col).alias("_s"), F.count(value_col).alias("_c")))
    bucket = F.floor(t / seconds).cast("long")

    def block(of: Column, side: str = "") -> Column:
        return F.xxhash64(*[side + k for k in keys[:-1] or keys], of)

    own = F.struct(bucket.alias("b"), t.alias("at"), F.lit(True).alias("own"))
    look_back = F.struct((bucket + 1).alias("b"), (t + seconds).alias("at"), F.lit(False).alias("own"))
    spread = (per_second.select(*keys, "_s", "_c", F.explode(
        F.when(t.isNull(), F.array(own)).otherwise(F.array(own, look_back))).alias("_k"))
        .select(*keys, "_s", "_c", F.col("_k.b").alias("_bucket"), F.col("_k.at").alias("_at"),
                F.col("_k.own").alias("_own"))
        .withColumn("_block", block(F.col("_bucket"))).repartition("_block"))
    series = Window.partitionBy("_block", *keys, "_bucket")
    up_to = series.orderBy(F.asc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    since = series.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def total(name: str) -> Column:
        return (F.coalesce(F.sum(F.when(F.col("_own"), F.col(name))).over(up_to), F.lit(0))
                + F.coalesce(F.sum(F.when(~F.col("_own"), F.col(name))).over(since), F.lit(0)))

    means = (spread.withColumns({"_sum": total("_s"), "_n": total("_c")}).filter(F.col("_own"))
             .select("_block", *keys, F.col("_at").alias(time_col),
                     F.when(F.col("_n") > 0, F.round(F.col("_sum") / F.col("_n"), decimals)).alias(out_col)))
    # Else both sides of the join would move again, to be spread by all of its keys.
    df.sparkSession.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    same_block = block(F.floor(F.col("_l." + time_col) / seconds).cast("long"), "_l.") == F.col("_r._block")
    joined = df.repartition(block(bucket)).alias("_l").join(
        means.hint("shuffle_hash").alias("_r"), same_block & null_safe_keys("_l", "_r", keys + [time_col]), "left")
    return joined.select("_l.*", F.col("_r." + out_col).alias(out_col))


def rolling_mean_24h(df: DataFrame, pollutants: Sequence[str] = POLLUTANTS) -> DataFrame:
    """Rows of ``pollutants`` with ``timestamp_field``, ``date_unix`` and ``rolling_avg``."""
    return rolling_mean(with_epoch_seconds(filter_pollutants(df, pollutants)))


def aqi_columns(df: DataFrame, mean_col: str = "rolling_avg") -> DataFrame:
    """Add ``pm25_aqi`` and ``pm10_aqi``: each set only on its pollutant's rows."""
    x = F.col(mean_col)
    return df.withColumns({
        "pm25_aqi": F.when(F.col("parameter") == "pm25", pm25_index(x)),
        "pm10_aqi": F.when(F.col("parameter") == "pm10", pm10_index(x)),
    })


def select_countries(df: DataFrame, countries: Sequence[str] | DataFrame = COUNTRIES,
                     code_col: str = "country_code") -> DataFrame:
    """Rows whose ``country`` equals one of the codes, exactly.

    ``countries`` is a list of codes or a DataFrame of codes (as from a
    country list file).  A code DataFrame is trimmed and joined with a left
    semi join.  No broadcast is forced: the planner broadcasts the code side
    only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
    and falls back to a shuffled join otherwise.
    """
    if isinstance(countries, DataFrame):
        codes = (countries.select(strip_space(F.col(code_col)).alias("_code"))
                 .filter(F.col("_code").isNotNull()).distinct())
        return df.join(codes, df["country"] == codes["_code"], "left_semi")
    return df.filter(F.col("country").isin(list(countries)))


def aqi_transform(df: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                  countries: Sequence[str] | DataFrame = COUNTRIES,
                  pollutants: Sequence[str] = POLLUTANTS) -> DataFrame:
    """Readings of ``countries`` with their series' 24-hour mean and AQI.

    Pollutant filter, ``timestamp_field`` and ``date_unix``, trailing mean
    over all countries' rows, both particulate index columns, then the
    country filter.  One output row per surviving input row.
    """
    prepared = with_epoch_seconds(filter_pollutants(df, pollutants))
    scored = aqi_columns(rolling_mean(prepared, keys=keys))
    return select_countries(scored, countries)
