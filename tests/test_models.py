"""Held-out accuracy of the next-hour forecast and shape checks of the other models."""

import math

from pyspark.sql import functions as F

from airshed.operators.aggregates import hourly_means
from airshed.operators import models as operators
from airshed.plans import models
from airshed.sources import tables
from conftest import sf_dir


def test_forecast_beats_persistence_on_held_out_hours(spark):
    d = sf_dir("sf0.01")
    f = models.pm25_next_hour_forecast(spark, d)
    hm = hourly_means(tables.readings(spark, d)).filter(F.col("parameter") == "pm25")
    cur = hm.select("city", F.col("hour"), F.col("mean").alias("now"))
    j = f.join(cur, ["city", "hour"]).collect()
    assert j and all(r.hour.month == 4 for r in j)
    model = math.sqrt(sum((r.forecast - r.actual) ** 2 for r in j) / len(j))
    persistence = math.sqrt(sum((r.now - r.actual) ** 2 for r in j) / len(j))
    assert model <= persistence


def test_clusters_cover_every_pm25_station(spark):
    d = sf_dir("sf0.001")
    c = models.station_profile_clusters(spark, d).collect()
    assert c and len({r.location for r in c}) == len(c)
    assert all(0 <= r.cluster < 4 for r in c)
    largest = max(sum(r.cluster == k for r in c) for k in range(4))
    assert largest < 0.8 * len(c)  # spikes and error codes don't leave all others in one group


def test_imputation_only_fills_missing_pm25(spark):
    d = sf_dir("sf0.001")
    rows = models.pm25_imputation_from_pm10(spark, d).collect()
    assert all(r.pm25_estimate is not None and r.pm10 is not None for r in rows)


def test_calibration_comes_closer_to_official_stations(spark):
    rows = [r for r in models.calibrate_sensors(spark, sf_dir("sf0.01")).collect()]
    assert rows and all(r.corrected >= 0 and r.hour.month == 4 for r in rows)
    beside = [r for r in rows if r.reference is not None]
    assert len(beside) >= 30
    assert sum(abs(r.corrected - r.reference) for r in beside) < sum(abs(r.value - r.reference) for r in beside)


def test_calibration_of_made_up_sensors(spark):
    """A sensor that reads twice the official level, one in a silent city, and one without a city."""
    rows = []
    for day in ("2025-03-30", "2025-03-31", "2025-04-01"):
        for hour in range(24):
            level = 5.0 + hour
            at = (f"{day}T{hour:02d}:00:00.000Z",)
            rows += [("official", "A", "government", level, at), ("double", "A", "research", 2 * level, at),
                     ("alone", "B", "other", 2 * level, at), ("alone", None, "other", 2 * level, at)]
    schema = "location string, city string, source_type string, value double, date struct<utc:string>"
    df = spark.createDataFrame(rows, schema).withColumn("parameter", F.lit("pm25"))
    got = operators.calibrate_sensors(df).collect()
    assert len(got) == 72
    assert all(abs(r.corrected - r.value / 2) < 1e-9 for r in got)
    assert all((r.reference is None) == (r.location == "alone") for r in got)
    untrained = operators.calibrate_sensors(df.filter("source_type <> 'government'")).collect()
    assert len(untrained) == 72 and all(r.corrected == r.value for r in untrained)
