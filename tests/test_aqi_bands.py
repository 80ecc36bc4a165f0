"""Golden index values of the band interpolation and band numbering."""

import pytest
from pyspark.sql import functions as F

from airshed.functions.aqi import PM10_BANDS, PM25_BANDS, band_interpolate, band_number

PM25_CASES = [
    (None, None), (-1.0, None), (0.0, 0.0), (6.0, 25.0), (12.0, 50.0), (12.05, None),
    (12.1, 51.0), (40.0, 112.080402), (100.0, 173.976818), (200.0, 250.054054),
    (300.0, 350.054054), (400.0, 433.691795), (500.4, 500.0), (500.5, 500.0),
    (1000.0, 500.249375), (999999.9, 999.0), (1000000.0, None),
]
PM10_CASES = [
    (27.0, 25.0), (54.0, 50.0), (54.5, None), (55.0, 51.0), (200.0, 123.272727),
    (300.0, 173.272727), (400.0, 265.565217), (450.0, 332.329114), (550.0, 446.0),
    (604.05, None), (604.1, 500.0), (99999.9, 999.0), (100000.0, None),
]


@pytest.mark.parametrize("bands,cases", [(PM25_BANDS, PM25_CASES), (PM10_BANDS, PM10_CASES)])
def test_band_interpolate(spark, bands, cases):
    df = spark.createDataFrame([(x,) for x, _ in cases], "x double")
    got = [r[0] for r in df.select(band_interpolate(F.col("x"), bands)).collect()]
    for (x, want), g in zip(cases, got):
        if want is None:
            assert g is None, (x, g)
        else:
            assert g == pytest.approx(want, abs=1e-6), (x, g)


def test_band_number(spark):
    df = spark.createDataFrame([(0.0,), (12.05,), (12.1,), (600.0,), (-3.0,), (None,)], "x double")
    got = [r[0] for r in df.select(band_number(F.col("x"), PM25_BANDS)).collect()]
    assert got == [1, 0, 2, 8, 0, 0]


def test_index_never_falls_as_concentration_rises(spark):
    xs = [i / 10 for i in range(0, 7000)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for bands in (PM25_BANDS, PM10_BANDS):
        got = [r[0] for r in df.select(band_interpolate(F.col("x"), bands)).collect()]
        seen = [g for g in got if g is not None]
        assert seen == sorted(seen)
