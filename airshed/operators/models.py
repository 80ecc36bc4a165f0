"""Learned summaries of the hourly series: station profile clusters, a
next-hour PM2.5 forecast, PM2.5 estimates from PM10 and neighbours, and sensor
calibration.

Features are built with DataFrame aggregations; models are Spark ML
estimators, which train with distributed passes over the data.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.aqi import PM25_BANDS
from airshed.functions.timeparse import SECONDS_PER_HOUR, hour_number
from airshed.operators.aggregates import hourly_means
from airshed.operators.series import station_hourly_means
from airshed.operators.transform import with_epoch_seconds
from airshed.session import checkpoint_root

# First hour forecast (UTC); earlier hours train the model.
FORECAST_SPLIT = datetime(2025, 4, 1, tzinfo=timezone.utc)


def station_profile_clusters(readings: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster stations by their usual PM2.5 at each UTC hour of day.

    Profiles are medians on a log scale, so a few spikes don't decide the
    groups.  Hours a station never reported take its overall median; profiles
    are scaled to unit variance before k-means so shape and level both count.
    """
    valid = readings.filter(F.col("value") >= 0)
    s = station_hourly_means(valid).filter(F.col("parameter") == "pm25")
    hod = F.pmod(F.col("h"), F.lit(24)).cast("int")
    prof = s.withColumn("_hod", hod).groupBy("location").pivot("_hod", list(range(24))).agg(F.percentile_approx("v", 0.5))
    overall = s.groupBy("location").agg(F.avg("v").alias("mean_pm25"), F.percentile_approx("v", 0.5).alias("_usual"),
                                        F.countDistinct(hod).alias("hours_covered"))
    p = prof.join(overall, "location")
    cols = [str(i) for i in range(24)]
    filled = p.select("location", "mean_pm25", "hours_covered",
                      *[F.log1p(F.coalesce(F.col(f"`{c}`"), F.col("_usual"))).alias(f"h{c}") for c in cols])
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[f"h{c}" for c in cols], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipe.fit(filled)
    return (model.transform(filled)
            .select("location", F.col("cluster").cast("int").alias("cluster"), "hours_covered",
                    "mean_pm25"))


def _city_hour_pairs(readings: DataFrame) -> DataFrame:
    hm = hourly_means(readings).filter(F.col("parameter").isin("pm25", "pm10"))
    return (hm.groupBy("city", "h")
            .agg(F.max(F.when(F.col("parameter") == "pm25", F.col("mean"))).alias("pm25"),
                 F.max(F.when(F.col("parameter") == "pm10", F.col("mean"))).alias("pm10")))


def _forecast_features(ex: DataFrame, cap25: float, cap10: float) -> DataFrame:
    """Clipped levels, the excess above the clip (spikes), a PM10 flag and hour of day."""
    c25 = F.least(F.col("pm25"), F.lit(cap25))
    c10 = F.least(F.coalesce("pm10", F.lit(0.0)), F.lit(cap10))
    return ex.withColumns({
        "f_pm25": c25, "f_excess": F.col("pm25") - c25, "f_pm10": c10,
        "f_pm10_missing": F.col("pm10").isNull().cast("double"),
        "hod": F.pmod(F.col("h"), F.lit(24)).cast("double"),
        "delta": F.col("label") - F.col("pm25")})


def _delta_model():
    return Pipeline(stages=[
        OneHotEncoder(inputCols=["hod"], outputCols=["hod_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["f_pm25", "f_excess", "f_pm10", "f_pm10_missing", "hod_vec"],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="delta", predictionCol="_d",
                         regParam=0.1, elasticNetParam=0.0),
    ])


def pm25_next_hour_forecast(readings: DataFrame, split: datetime = FORECAST_SPLIT,
                            validation_days: int = 3) -> DataFrame:
    """Forecast each city's next-hour PM2.5 from its current hour.

    Examples are city hours ``h`` with PM2.5 means at ``h`` and ``h + 1``.
    A ridge-regularised linear model learns the change from ``h`` to
    ``h + 1`` from the clipped PM2.5 and PM10 levels, the excess of a spike
    above the clip, a missing-PM10 flag and the hour of day.  The forecast
    is the current value plus a share ``alpha`` of the predicted change;
    ``alpha`` is chosen on the last ``validation_days`` before ``split``
    (``alpha = 0`` is persistence), then the model is refit on all hours
    before ``split`` and applied from ``split`` on.
    """
    checkpoint_root(readings.sparkSession)
    pairs = _city_hour_pairs(readings)
    nxt = pairs.select(F.col("city").alias("_city"), (F.col("h") - 1).alias("_h"), F.col("pm25").alias("label"))
    # Readings without a city form a group of their own.
    same = F.col("city").eqNullSafe(F.col("_city")) & (F.col("h") == F.col("_h"))
    ex = (pairs.filter(F.col("pm25").isNotNull())
          .join(nxt.filter(F.col("label").isNotNull()), same).drop("_city", "_h")).checkpoint()
    split_h = F.lit(int(split.timestamp()) // SECONDS_PER_HOUR)
    train = ex.filter(F.col("h") < split_h)
    caps = train.agg(F.percentile_approx("pm25", 0.99, 1000).alias("c25"),
                     F.percentile_approx("pm10", 0.99, 1000).alias("c10")).first()
    cap25 = float(caps["c25"] or 0.0)
    cap10 = float(caps["c10"] or 0.0)
    feats = _forecast_features(ex, cap25, cap10)
    train = feats.filter(F.col("h") < split_h)
    valid_from = split_h - validation_days * 24
    fit = train.filter(F.col("h") < valid_from)
    valid = train.filter(F.col("h") >= valid_from)
    alphas = (0.0, 0.25, 0.5, 0.75, 1.0)
    alpha = 0.0
    if not fit.isEmpty() and not valid.isEmpty():
        scored = _delta_model().fit(fit).transform(valid)
        err = scored.agg(*[F.avg(F.pow(F.col("delta") - a * F.col("_d"), 2)).alias(f"a{i}")
                           for i, a in enumerate(alphas)]).first()
        alpha = min(alphas, key=lambda a: err[f"a{alphas.index(a)}"])
    out = _delta_model().fit(train).transform(feats.filter(F.col("h") >= split_h))
    return out.select("city", F.timestamp_seconds(F.col("h") * SECONDS_PER_HOUR).alias("hour"),
                      F.col("label").alias("actual"),
                      (F.col("pm25") + F.lit(alpha) * F.col("_d")).alias("forecast"))


def pm25_imputation_from_pm10(readings: DataFrame) -> DataFrame:
    """Estimate PM2.5 at station hours that report PM10 but no PM2.5.

    Two estimates: the station's PM10 times its city's median PM2.5/PM10
    ratio over hours where stations reported both, and the mean PM2.5 of
    the city's other stations in that hour.  Where both exist the estimate
    is their average.
    """
    # Negative values are error codes or noise around zero, not concentrations.
    valid = readings.filter(F.col("value") >= 0)
    s = station_hourly_means(valid).filter(F.col("parameter").isin("pm25", "pm10"))
    city = (readings.groupBy("location").agg(F.min("city").alias("city"))
            .filter(F.col("city").isNotNull()))
    wide = (s.groupBy("location", "h")
            .agg(F.max(F.when(F.col("parameter") == "pm25", F.col("v"))).alias("pm25"),
                 F.max(F.when(F.col("parameter") == "pm10", F.col("v"))).alias("pm10"))
            .join(city, "location"))
    both = wide.filter(F.col("pm25").isNotNull() & (F.col("pm10") > 0) & (F.col("pm25") >= 0))
    ratio = both.groupBy("city").agg(F.percentile_approx(F.col("pm25") / F.col("pm10"), 0.5)
                                     .alias("ratio"))
    neighbours = (wide.filter(F.col("pm25").isNotNull()).groupBy("city", "h")
                  .agg(F.avg("pm25").alias("neighbours_pm25")))
    missing = wide.filter(F.col("pm25").isNull() & F.col("pm10").isNotNull())
    j = missing.join(ratio, "city", "left").join(neighbours, ["city", "h"], "left")
    from_ratio = F.col("pm10") * F.col("ratio")
    est = (F.when(from_ratio.isNotNull() & F.col("neighbours_pm25").isNotNull(),
                  (from_ratio + F.col("neighbours_pm25")) / 2)
           .otherwise(F.coalesce(from_ratio, F.col("neighbours_pm25"))))
    method = (F.when(from_ratio.isNotNull() & F.col("neighbours_pm25").isNotNull(), "ratio+neighbours")
              .when(from_ratio.isNotNull(), "ratio").when(F.col("neighbours_pm25").isNotNull(), "neighbours"))
    return (j.select("location", "city", F.timestamp_seconds(F.col("h") * SECONDS_PER_HOUR).alias("hour"),
                     "pm10", "ratio", "neighbours_pm25", est.alias("pm25_estimate"),
                     method.alias("method"))
            .filter(F.col("pm25_estimate").isNotNull()))


def calibrate_sensors(readings: DataFrame, split: datetime = FORECAST_SPLIT) -> DataFrame:
    """Hourly PM2.5 of research and volunteer sensors, corrected towards their city's official stations.

    Before ``split`` each sensor learns its median ratio to the official mean
    and the usual level of that mean; a sensor that never had one beside it
    takes those of all sensors.  The correction is a blend of the scaled
    reading and the usual level, with the share that errs least before
    ``split``.  Without any official reading before it, values stay as they are.
    """
    checkpoint_root(readings.sparkSession)
    valid = (with_epoch_seconds(readings.filter((F.col("parameter") == "pm25")
                                                & F.col("value").between(0, PM25_BANDS[-1][1])))
             .filter(F.col("date_unix").isNotNull()).withColumn("h", hour_number(F.col("date_unix"))))
    official = (valid.filter((F.col("source_type") == "government") & F.col("city").isNotNull())
                .groupBy("city", "h").agg(F.avg("value").alias("reference")))
    hours = (valid.filter(F.col("source_type").isin("research", "other"))
             .groupBy("location", "city", "h").agg(F.avg("value").alias("value"))
             .join(official, ["city", "h"], "left")).checkpoint()
    split_h = int(split.timestamp()) // SECONDS_PER_HOUR
    train = hours.filter((F.col("h") < split_h) & F.col("reference").isNotNull())
    ratio = F.percentile_approx(F.when(F.col("value") > 0, F.col("reference") / F.col("value")), 0.5)
    usual = F.percentile_approx("reference", 0.5)
    overall = train.agg(ratio.alias("ratio"), usual.alias("usual"), F.percentile_approx("reference", 0.99).alias("top")).first()
    later = hours.filter(F.col("h") >= split_h)
    if overall.usual is None:
        corrected = later.withColumn("corrected", F.col("value"))
    else:
        own = train.groupBy(F.col("location").alias("_l"), F.col("city").alias("_c")).agg(ratio.alias("ratio"), usual.alias("usual"))
        scale = F.coalesce("ratio", F.lit(1.0 if overall.ratio is None else overall.ratio))
        level = F.least(F.col("value") * scale, F.lit(overall.top))
        base = F.coalesce("usual", F.lit(overall.usual))

        def blended(rows: DataFrame, share) -> DataFrame:
            same = F.col("location").eqNullSafe(F.col("_l")) & (F.col("city") == F.col("_c"))
            return rows.join(own, same, "left").withColumn("corrected", share * level + (1 - share) * base)

        shares = (0.0, 0.25, 0.5, 0.75, 1.0)
        tried = blended(train.withColumn("share", F.explode(F.array(*map(F.lit, shares)))), F.col("share"))
        best = tried.groupBy("share").agg(F.avg(F.abs(F.col("corrected") - F.col("reference"))).alias("e")).orderBy("e", F.desc("share")).first()
        corrected = blended(later, F.lit(best.share))
    return corrected.select("location", "city", F.timestamp_seconds(F.col("h") * SECONDS_PER_HOUR).alias("hour"),
                            "value", "reference", "corrected")
