"""The air quality transform on hand-made edge-case rows.

The rows are made up for the test: two upload files ``a`` and ``b`` with a
single reading, exact 24-hour boundaries, milliseconds, NULL values, NULL
cities, bad times, other countries and other pollutants.
"""

import pytest
from pyspark.sql import functions as F

from airshed.operators import transform as tf

SCHEMA = ("id long, file string, country string, city string, parameter string, value double, "
          "date struct<utc:string,local:string>")

ROWS = [
    (1, "a", "GB", "Alder", "pm25", 10.0, "2021-10-06T00:00:00.000Z"),
    (2, "a", "GB", "Alder", "pm25", 20.0, "2021-10-06T12:00:00.000Z"),
    (3, "a", "GB", "Alder", "pm25", 30.0, "2021-10-06T12:00:00.999Z"),
    (4, "b", "GB", "Alder", "pm25", 40.0, "2021-10-07T00:00:00.000Z"),
    (5, "b", "GB", "Alder", "pm25", None, "2021-10-07T00:00:01.000Z"),
    (6, "a", "GB", "Alder", "pm10", 27.0, "2021-10-06T00:00:00.000Z"),
    (7, "a", "GB", "Alder", "so2", 5.0, "2021-10-06T00:00:00.000Z"),
    (8, "a", "FR", "Birch", "pm10", 54.0, "2021-10-06T00:00:00.000Z"),
    (9, "a", "FR", "Birch", "pm10", 55.0, "2021-10-06T01:00:00.000Z"),
    (10, "a", "DE", "Cedar", "pm10", 100.0, "2021-10-06T00:00:00.000Z"),
    (11, "a", "NL", "Cedar", "pm10", 20.0, "2021-10-06T01:00:00.000Z"),
    (12, "a", "NL", None, "no2", 8.0, "2021-10-06T00:00:00.000Z"),
    (13, "a", "FR", None, "no2", 4.0, "2021-10-06T01:00:00.000Z"),
    (14, "a", "FR", "Damson", "pm25", -1.0, "2021-10-06T00:00:00.000Z"),
    (15, "a", "GB", "Elm", "o3", None, "2021-10-06T00:00:00.000Z"),
    (16, "a", "GB", "Elm", "co", 3.0, "junk"),
    (17, "a", "GB", "Elm", "co", 5.0, "2021-10-06T00:00:00Z"),
    (18, "a", "GB", "Elm", "PM25", 9.0, "2021-10-06T00:00:00.000Z"),
]

# id -> (mean, index) when both files are read together; absent ids are dropped.
TOGETHER = {1: (10, 41.666667), 2: (20, 67.613734), 3: (20, 67.613734), 4: (25, 78.128755),
            5: (30, 88.643777), 6: (27, 25), 8: (54, 50), 9: (54.5, None), 11: (60, 53.474747),
            12: (8, None), 13: (6, None), 14: (-1, None), 15: (None, None), 16: (4, None),
            17: (4, None)}
# id -> mean when each file is processed alone.
PER_FILE = {**{k: v[0] for k, v in TOGETHER.items()}, 4: 40, 5: 40}


@pytest.fixture()
def edge_rows(spark):
    data = [(i, f, c, city, p, v, {"utc": u, "local": None}) for i, f, c, city, p, v, u in ROWS]
    return spark.createDataFrame(data, SCHEMA)


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-6)


def test_transform_edge_rows(edge_rows):
    out = tf.aqi_transform(edge_rows).collect()
    assert sorted(r.id for r in out) == sorted(TOGETHER)
    for r in out:
        mean, index = TOGETHER[r.id]
        assert _close(r.rolling_avg, mean), r
        got_index = r.pm25_aqi if r.parameter == "pm25" else r.pm10_aqi
        assert _close(got_index, index), r
        other = r.pm10_aqi if r.parameter == "pm25" else r.pm25_aqi
        assert other is None
    assert {r.id: r.date_unix for r in out}[1] == 1633478400
    assert {r.id: r.date_unix for r in out}[3] == 1633521600


def test_per_file_series(edge_rows):
    out = tf.aqi_transform(edge_rows, keys=("file", "city", "parameter")).collect()
    for r in out:
        assert _close(r.rolling_avg, PER_FILE[r.id]), r


def test_same_result_in_other_time_zone_and_partitioning(spark, edge_rows):
    base = sorted((r.id, r.date_unix, r.rolling_avg) for r in tf.aqi_transform(edge_rows).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Amsterdam")
        other = tf.aqi_transform(edge_rows.repartition(7)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert base == sorted((r.id, r.date_unix, r.rolling_avg) for r in other)


def test_epoch_parsing(spark):
    from airshed.functions.timeparse import epoch_seconds
    cases = [("2025-03-10T00:00:00.999Z", 1741564800), ("2025-03-10T00:00:00Z", None),
             ("2025-03-10T00:00:00.000+00:00", None), ("2025-02-30T00:00:00.000Z", None),
             ("", None), (None, None), ("junk", None), ("2025-03-30T01:00:00.000Z", 1743296400)]
    df = spark.createDataFrame(cases, "s string, want long")
    got = df.select(epoch_seconds(F.col("s")).alias("g"), "want").collect()
    assert all(r.g == r.want for r in got), got


def test_plan_has_no_python_and_pushes_pollutant_filter(spark, tmp_path, edge_rows):
    path = str(tmp_path / "r")
    edge_rows.write.parquet(path)
    plan = tf.aqi_transform(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [In(parameter" in plan or "PushedFilters: [IsNotNull(parameter), In(parameter" in plan
    # The aggregation side of the rolling mean reads four columns, date.utc only.
    assert "ReadSchema: struct<city:string,parameter:string,value:double,date:struct<utc:string>>" in plan
    # The country filter reaches the scan of the wide side.
    assert "In(country, [FR,GB,NL])" in plan


def test_mean_lies_within_frame(edge_rows):
    rows = tf.rolling_mean_24h(edge_rows.filter(F.col("value").isNotNull())).collect()
    for r in rows:
        if r.date_unix is None or r.rolling_avg is None:
            continue
        frame = [x.value for x in rows if x.city == r.city and x.parameter == r.parameter
                 and x.date_unix is not None and r.date_unix - 86400 <= x.date_unix <= r.date_unix]
        assert min(frame) - 1e-6 <= r.rolling_avg <= max(frame) + 1e-6


def test_pollutant_filter_reaches_both_scans(spark):
    from airshed.plans import airquality as aq
    from conftest import sf_dir
    for query in (aq.score_pm25, aq.gap_free_aqi, aq.aqi_band_counts, aq.latest_aqi_per_city):
        plan = query(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        filters = [line for line in plan.splitlines() if "Filter" in line and "parameter" in line]
        assert len(filters) == 2 and all("pm25" in line and "o3" not in line for line in filters), plan


def test_rolling_mean_sorts_no_rows_for_its_join(spark):
    from airshed.operators.transform import rolling_mean
    rows = spark.range(10).selectExpr("'Alder' AS city", "'pm25' AS parameter", "id AS date_unix", "1.0D AS value")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        plan = rolling_mean(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_rolling_mean_moves_rows_and_means_once(spark):
    """Once to sum up each second, once to add up the seconds of a day, and once for the rows that get the means."""
    from airshed.operators.transform import rolling_mean
    rows = spark.createDataFrame([("Alder", "pm25", 5, 1.0)], "city string, parameter string, date_unix long, value double")
    plan = rolling_mean(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3, plan
