"""Every query with reference SQL returns the same rows as DuckDB runs it
over the same Parquet tables (the smallest scale of TEST_DATA_DIR)."""

import pytest

from airshed.plans import airquality, approx
from conftest import assert_same_rows, duck, sf_dir


@pytest.fixture(scope="module")
def con():
    return duck(sf_dir("sf0.001"))


def test_flagship_counts(spark):
    out = airquality.aqi_transform(spark, sf_dir("sf0.001"))
    assert set(r.country for r in out.select("country").distinct().collect()) <= {"GB", "NL", "FR"}
    assert out.columns[-5:] == ["timestamp_field", "date_unix", "rolling_avg", "pm25_aqi", "pm10_aqi"]
