"""The day-bucketed rolling mean equals a plain range window on random series.

The series are generated: few cities, times spread over several days with
ties, exact 24-hour gaps, NULL times and NULL values.
"""

import time

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from airshed.operators.transform import rolling_mean

TIMES = st.one_of(st.none(), st.integers(0, 5).map(lambda d: 1_700_000_000 + d * 86400),
                  st.integers(1_700_000_000, 1_700_000_000 + 5 * 86400))
ROW = st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from(["pm25", "o3"]), TIMES,
                st.one_of(st.none(), st.floats(-5, 500, allow_nan=False).map(lambda v: round(v, 2))))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_matches_plain_window(spark, rows):
    data = [(i, c, p, t, v) for i, (c, p, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, city string, parameter string, date_unix long, value double")
    got = {r.id: r.rolling_avg for r in rolling_mean(df).collect()}
    w = Window.partitionBy("city", "parameter").orderBy("date_unix").rangeBetween(-86400, 0)
    want = {r.id: r.m for r in df.select("id", F.round(F.avg("value").over(w), 9).alias("m")).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert (got[k] is None) == (want[k] is None), (k, got[k], want[k])
        if want[k] is not None:
            assert abs(got[k] - want[k]) <= 1e-6


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=30), st.sampled_from([3600, 28800, 200_000]))
def test_other_spans(spark, rows, seconds):
    data = [(i, c, p, t, v) for i, (c, p, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, city string, parameter string, date_unix long, value double")
    got = {r.id: r.rolling_avg for r in rolling_mean(df, seconds=seconds).collect()}
    w = Window.partitionBy("city", "parameter").orderBy("date_unix").rangeBetween(-seconds, 0)
    for r in df.select("id", F.round(F.avg("value").over(w), 9).alias("m")).collect():
        assert got[r.id] == r.m or abs(got[r.id] - r.m) <= 1e-6


def test_many_seconds_in_one_day(spark):
    """Every second of a day, where the work must not grow with the square of the seconds."""
    df = spark.range(80_000).selectExpr("id", "'A' AS city", "'o3' AS parameter", "1700006400 + id AS date_unix",
                                        "CAST(id AS double) AS value")
    began = time.monotonic()
    assert rolling_mean(df).where("rolling_avg = id / 2").count() == 80_000
    assert time.monotonic() - began < 10
