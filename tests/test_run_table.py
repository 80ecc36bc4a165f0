"""Concurrent runs, retries, failures and compaction of a shared table."""

import os
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from airshed.sinks.run_table import RunTable
from airshed.sources.tables import READINGS_SCHEMA

SCHEMA = "id int, country string, tags array<string>"


def rows(spark, *ids):
    return spark.createDataFrame([(i, ("GB", "FR", None)[i % 3], ["t"]) for i in ids], SCHEMA)


def ids(table):
    return sorted(r.id for r in table.read().collect())


def test_runs_at_once_lose_and_double_nothing(spark, tmp_path):
    table = RunTable(spark, str(tmp_path / "t"))
    with ThreadPoolExecutor(4) as pool:
        runs = [pool.submit(table.append, rows(spark, n, n, n + 100), f"run {n % 8}") for n in [*range(8), *range(8)]]
        [r.result() for r in runs]
    want = sorted(i for n in range(8) for i in (n, n, n + 100))
    assert ids(table) == want
    table.append(rows(spark, 5), "run 5")  # tried again later
    assert ids(table) == want


def test_failed_run_leaves_no_row(spark, tmp_path):
    table = RunTable(spark, str(tmp_path / "t"))
    table.append(rows(spark, 1), "a")
    broken = rows(spark, 2, 3).withColumn("id", F.expr("if(id = 3, raise_error('made-up failure'), id)"))
    with pytest.raises(Exception, match="made-up failure"):
        table.append(broken, "b")
    assert ids(table) == [1]
    table.append(rows(spark, 2, 3), "b")
    assert ids(table) == [1, 2, 3]


def test_columns_of_different_runs(spark, tmp_path):
    table = RunTable(spark, str(tmp_path / "t"), fmt="orc", options={"compression": "zlib"})
    assert table.files().collect() == []
    table.append(rows(spark, 1), "a")
    table.append(spark.createDataFrame([("NL", 2.5, (7,))], "country string, id double, s struct<x:int>"), "b")
    got = {r.id: r.asDict(recursive=True) for r in table.read().collect()}
    assert got[1.0]["s"] is None and got[2.5]["tags"] is None and got[2.5]["s"] == {"x": 7}
    names = [f for _, _, files in os.walk(tmp_path / "t" / "rows") for f in files if f.endswith(".orc")]
    assert names and all(".zlib" in n for n in names)


def test_compaction_keeps_rows(spark, tmp_path):
    table = RunTable(spark, str(tmp_path / "t"))
    for n in range(5):
        table.append(rows(spark, n, n, n + 3), f"run {n}")
    want, before, schema = ids(table), table.read(), table.read().schema
    assert {r.country: r.files >= 3 for r in table.files().collect()} == {"GB": True, "FR": True, None: True}
    table.compact()
    assert ids(table) == want == sorted(r.id for r in before.collect()) and table.read().schema == schema
    assert {r.country: r.files for r in table.files().collect()} == {"GB": 1, "FR": 1, None: 1}
    assert len(table.unread_folders()) == 5
    table.compact()
    folders = len(os.listdir(tmp_path / "t" / "rows"))
    table.append(rows(spark, 1), "run 1")  # an old run tried again writes nothing
    assert len(os.listdir(tmp_path / "t" / "rows")) == folders
    table.append(rows(spark, 50), "later")
    assert ids(table) == [*want, 50]
    table.compact(file_bytes=100)
    assert ids(table) == [*want, 50]


def test_compaction_that_stops_or_races(spark, tmp_path, monkeypatch):
    table = RunTable(spark, str(tmp_path / "t"))
    for n in range(3):
        table.append(rows(spark, n), f"run {n}")
    seen = table.records()
    with monkeypatch.context() as m:  # stops after the rows, before the record
        m.setattr(spark, "createDataFrame", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.compact()
    assert ids(table) == [0, 1, 2]
    table.compact()
    table.append(rows(spark, 9), "run 9")
    with monkeypatch.context() as m:  # another job compacts what it saw before the first one ended
        m.setattr(RunTable, "records", lambda self: seen)
        table.compact()
    assert ids(table) == [0, 1, 2, 9]
    table.compact()
    assert ids(table) == [0, 1, 2, 9]


def test_many_runs_in_one_job(spark, tmp_path):
    table = RunTable(spark, str(tmp_path / "t"))
    name = F.concat(F.lit("file/"), F.col("id").cast("string"))
    table.append(rows(spark, 2), "file/2")
    done = len(os.listdir(tmp_path / "t" / "runs"))
    table.append_each(rows(spark, 1, 1, 2, 4), name, ["file/1", "file/2", "file/3", "file/4"])  # file 3 has no row
    assert len(os.listdir(tmp_path / "t" / "runs")) == done + 1
    assert ids(table) == [1, 1, 2, 4] and set(table.records()) == {f"file/{n}" for n in range(1, 5)}
    assert {r.country: r.files for r in table.files().collect()} == {"FR": 2, None: 1}
    table.append(rows(spark, 3), "file/3")  # has been there, without a row
    table.append_each(rows(spark, 4, 5), name, ["file/4", "file/5"])
    assert ids(table) == [1, 1, 2, 4, 5]


def test_jobs_that_add_the_same_runs_at_once(spark, tmp_path, monkeypatch):
    table, name = RunTable(spark, str(tmp_path / "t")), F.col("id").cast("string")
    table.append_each(rows(spark, 1, 2), name, ["1", "2"])
    with monkeypatch.context() as m:  # the second job looked before the first one ended
        m.setattr(RunTable, "runs", lambda self: {})
        table.append_each(rows(spark, 2, 3), name, ["2", "3"])
    assert ids(table) == [1, 2, 3]
    table.compact()
    assert ids(table) == [1, 2, 3]


def test_uploads_fill_a_table_in_a_fixed_number_of_jobs(spark, tmp_path):
    from airshed.plans.jobs import fill_table
    line = '{"city":"Alder","country":"GB","parameter":"pm25","value":%d,"date":{"utc":"2021-10-06T00:00:00.000Z"}}'
    lines = spark.createDataFrame([(f"made/{n}", 1, line % n) for n in range(40)],  # made up for the test
                                  "file_name string, line_no int, line string")
    table = RunTable(spark, str(tmp_path / "t"))
    for _ in range(2):  # tried again, the uploads add nothing
        fill_table(table, lines, writers=2)
    assert sorted(r.rolling_avg for r in table.read().collect()) == list(range(40))
    assert len(table.records()) == 40 and len(os.listdir(tmp_path / "t" / "runs")) == 2


def test_backfill_and_all_upload_jobs_run_at_once(spark, tmp_path, monkeypatch):
    from airshed.plans import jobs
    lines = spark.createDataFrame([(f"made/{n}", 1, "{}") for n in range(40)],  # made up for the test
                                  "file_name string, line_no int, line string")
    together = Barrier(3, timeout=20)  # breaks if a job waits for another one's end
    monkeypatch.setattr(RunTable, "append", lambda *a: together.wait())
    monkeypatch.setattr(jobs, "append_upload_runs", lambda *a: together.wait())
    landed = spark.createDataFrame([], READINGS_SCHEMA)
    jobs.fill_table(RunTable(spark, str(tmp_path / "t")), lines, landed, writers=2)
