"""Hand-made rows for cases that the reference SQL cannot tell apart."""

from airshed.functions.timeparse import epoch_seconds
from airshed.plans.airquality import _truncate_to_band_precision
from pyspark.sql import functions as F


def test_time_with_line_break_is_not_a_time(spark):
    df = spark.createDataFrame([("2025-03-10T00:00:00.000Z\n",), ("2025-03-10T00:00:00.000Z",)], "t string")
    assert [r[0] for r in df.select(epoch_seconds(F.col("t"))).collect()] == [None, 1741564800]


def test_index_input_is_rounded_down(spark):
    df = spark.createDataFrame([("pm25", 12.09999996), ("pm25", 12.3), ("pm10", 54.99999999)], "parameter string, rolling_avg double")
    assert [r.truncated for r in _truncate_to_band_precision(df).collect()] == [12.0, 12.3, 54.0]
