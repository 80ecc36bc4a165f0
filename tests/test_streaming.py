"""Streaming jobs on small folders of files the tests write themselves.

All readings and uploaded lines here are made up for the test.
"""

import os

from pyspark.sql import functions as F

from airshed.operators.transform import aqi_transform
from airshed.sources.tables import READINGS_SCHEMA
from airshed.streaming import ingest


def _line(city, value, utc, country="GB", parameter="pm25"):
    return ('{"city":"%s","country":"%s","parameter":"%s","value":%s,"date":{"utc":"%s"}}'
            % (city, country, parameter, value, utc))


def _run(start):
    q = start()
    q.awaitTermination()
    assert q.exception() is None


def test_ingest_each_file_alone_and_restart_adds_nothing(spark, tmp_path):
    drop = tmp_path / "drop" / "day"
    drop.mkdir(parents=True)
    (drop / "a.ndjson").write_text(_line("Alder", 10, "2021-10-06T00:00:00.000Z") + "\n")
    (drop / "b.ndjson").write_text(_line("Alder", 40, "2021-10-07T00:00:00.000Z") + "\r\n\n")
    os.utime(drop / "a.ndjson", (1_600_000_000, 1_600_000_000))
    db = "ingest_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tmp_path}/db'")
    args = (spark, str(tmp_path / "drop" / "*" / "*.ndjson"), str(tmp_path / "drop"),
            f"{db}.aqi", str(tmp_path / "aqi"), str(tmp_path / "cp"))
    _run(lambda: ingest.ingest_on_arrival(*args, max_files_per_trigger=1))
    _run(lambda: ingest.ingest_on_arrival(*args, max_files_per_trigger=1))
    rows = sorted((r.file_name, r.line_no, r.rolling_avg) for r in spark.table(f"{db}.aqi").collect())
    assert rows == [("day/a.ndjson", 1, 10.0), ("day/b.ndjson", 1, 40.0)]


def test_lines_are_parsed_before_the_parts_of_a_query_that_share_them(spark):
    parsed = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda x: (parsed.add(1), x)[1]).asNondeterministic()
    texts = [_line("Alder", 10, "2021-10-06T00:00:00.000Z"), _line("Alder", 40, "junk"), '{"city":', None]
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate(texts)], "file_name string, line_no int, line string")
    with ingest.transformed_files(lines.withColumn("line", counted("line"))) as rows:
        assert parsed.value == len(texts)
        assert sorted((r.line_no, r.rolling_avg) for r in rows.collect()) == [(0, 10.0), (1, 40.0)]
    assert parsed.value == len(texts)


def _readings(spark, rows):
    data = [(i, f, None, "L" + str(i % 2), c, "GB", p, v, "µg/m³", {"utc": u, "local": None},
             None, None, None, None, None, None) for i, (f, c, p, v, u) in enumerate(rows)]
    return spark.createDataFrame(data, READINGS_SCHEMA)


ROWS = [
    ("f1", "Alder", "pm25", 10.0, "2021-10-06T00:00:00.000Z"),
    ("f1", "Alder", "pm25", 20.0, "2021-10-06T12:00:00.000Z"),
    ("f2", "Alder", "pm25", 40.0, "2021-10-07T00:00:00.000Z"),
    ("f3", "Alder", "pm25", 5.0, "2021-10-05T23:00:00.000Z"),   # arrives late
    ("f3", "Birch", "pm10", 60.0, "junk"),
    ("f3", "Birch", "pm10", 70.0, None),
]


def _arrivals(spark, tmp_path):
    src = tmp_path / "arrivals"
    for i, f in enumerate(("f1", "f2", "f3")):
        part = [r for r in ROWS if r[0] == f]
        _readings(spark, part).coalesce(1).write.parquet(str(src / f"batch={i}"))
    for i, f in enumerate(sorted(src.rglob("*.parquet"))):
        os.utime(f, (1_600_000_000 + i, 1_600_000_000 + i))
    return str(src / "*")
