"""Index bands by day, on made-up means."""

import datetime as dt

from airshed.operators.dated_bands import BAND_COLUMNS, lasting_bands, score_by_dated_bands

DAY = 86400


def test_each_day_has_its_bands(spark):
    d = dt.date(1970, 1, 3)  # day 2
    bands = [("pm25", None, d, 0.0, 10.0, 0.0, 50.0), ("pm25", d + dt.timedelta(days=1), None, 0.0, 5.0, 0.0, 50.0),
             ("pm25", d, d, 0.0, 20.0, 0.0, 100.0), ("pm10", None, None, 7.0, 7.0, 3.0, 3.0)]
    rows = [(1, "pm25", 5.0, 0), (2, "pm25", 5.0, 3 * DAY - 1), (3, "pm25", 5.0, 3 * DAY), (4, "pm25", 6.0, 3 * DAY),
            (5, "pm10", 7.0, 0), (6, "o3", 7.0, 0), (7, "pm25", None, 0), (8, "pm25", 5.0, None), (9, None, 1.0, 0),
            (10, "pm25", 15.0, 2 * DAY)]
    df = spark.createDataFrame(rows, "id int, parameter string, rolling_avg double, date_unix long")
    got = score_by_dated_bands(df, spark.createDataFrame(bands, BAND_COLUMNS))
    assert got.columns == [*df.columns, "aqi"]
    assert {r.id: r.aqi for r in got.collect()} == {
        1: 25, 2: 25, 3: 50, 4: None, 5: 3, 6: None, 7: None, 8: None, 9: None, 10: 75}
    # Bands for later days leave earlier indexes as they are.
    later = [*bands, ("pm25", dt.date(1971, 1, 1), None, 0.0, 1.0, 0.0, 9.0)]
    assert sorted(score_by_dated_bands(df, spark.createDataFrame(later, BAND_COLUMNS)).collect()) == sorted(got.collect())


def test_lasting_bands_equal_the_fixed_ones(spark):
    from pyspark.sql import functions as F
    from airshed.functions.aqi import particulate_index
    rows = [(p, x / 8, 10) for p in ("pm25", "pm10") for x in range(-9, 5000, 7)]
    df = spark.createDataFrame(rows, "parameter string, rolling_avg double, date_unix long")
    both = score_by_dated_bands(df, lasting_bands(spark)).withColumn(
        "fixed", particulate_index(F.col("parameter"), F.col("rolling_avg")))
    assert both.where("not (aqi <=> fixed)").count() == 0
