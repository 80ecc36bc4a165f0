"""Table and file sinks: country tables, schema merge, per-file replacement, CSV."""

import uuid
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from airshed.plans import jobs
from airshed.sources.tables import READINGS_SCHEMA


def _db(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/db'")
    return name


def test_country_csv_as_delivered(spark, tmp_path):
    from airshed.sources.countries import read_country_csv
    p = tmp_path / "countries.csv"
    p.write_text("country_code, country_name\nGB, Great Britain\nFR, France\nNL, Netherlands")
    rows = sorted(tuple(r) for r in read_country_csv(spark, str(p)).collect())
    assert rows == [("FR", "France"), ("GB", "Great Britain"), ("NL", "Netherlands")]


def test_two_appends_write_each_row_twice_and_no_other_copy(spark, tmp_path):
    # One reading made up for the test.
    row = (1, "f", None, "L", "Alder", "GB", "pm25", 10.0, "µg/m³", ("2021-10-06T00:00:00.000Z", None), None, None, None, None, None, None)
    spark.createDataFrame([row], READINGS_SCHEMA).write.parquet(str(tmp_path / "readings.parquet"))
    out = jobs.append_combined_table(spark, str(tmp_path))
    assert [(r.reading_id, r.country, r.rolling_avg) for r in out.collect()] == [(1, "GB", 10.0)] * 2
    table = next(p for p in Path(urlparse(out.inputFiles()[0]).path).parents if p.name == "aqi_combined")
    assert {p for p in table.parent.rglob("*.parquet") if p.is_file()} == {p for p in table.rglob("*.parquet")}


def test_append_uploads_parses_each_line_once(spark, tmp_path):
    # Made-up lines: a repeated reading, a broken one, blank and null text, and a null value in a field nobody listed.
    reading = ('{"city":"Alder","country":"GB","parameter":"pm25","value":%s,'
               '"date":{"utc":"2021-10-06T00:00:00.000Z"},"extra":%s}')
    texts = [reading % (10, '"x"'), reading % (10, '"x"'), reading % (40, "null"), '{"city":', " ", None]
    parsed = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda x: (parsed.add(1), x)[1]).asNondeterministic()
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate(texts)], "file_path string, line_no int, line string")
    jobs.append_uploads(lines.withColumn("line", counted("line")), str(tmp_path / "sink"))
    assert parsed.value == len(texts)
    got = sorted((r.line_no, r.rolling_avg, r.other_fields[0].value) for r in spark.read.parquet(str(tmp_path / "sink")).collect())
    assert got == [(0, 20.0, "x"), (1, 20.0, "x"), (2, 20.0, None)]
