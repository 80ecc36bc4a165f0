"""Invariants the queries promise, checked on the sf0.01 tables and on
made-up city names."""

import unicodedata

from pyspark.sql import functions as F

from airshed.functions.aqi import PM10_BANDS, PM25_BANDS
from airshed.operators import quality
from airshed.plans import airquality, approx, jobs
from airshed.plans import quality as quality_plans
from airshed.sources import tables
from conftest import sf_dir

D = sf_dir("sf0.01")


def test_output_counts_add_up(spark):
    for r in airquality.aqi_output_counts(spark, D).collect():
        assert r.indexed + r.null_mean + r.negative_mean + r.unbanded == r.pm_rows
        assert r.pm_rows <= r.rows


def test_gap_free_index_always_defined_in_range(spark):
    top = {"pm25": PM25_BANDS[-1][1], "pm10": PM10_BANDS[-1][1]}
    for r in airquality.gap_free_aqi(spark, D).collect():
        if r.truncated is not None and 0 <= r.truncated <= top[r.parameter]:
            assert r.aqi is not None, r


def test_dedupe_keeps_every_content_once(spark):
    r = tables.readings(spark, D)
    d = quality_plans.dedupe_readings(spark, D)
    assert d.count() == d.select("reading_id").distinct().count()
    content = list(quality.CONTENT_COLUMNS)
    assert r.select(*content).subtract(d.select(*content)).count() == 0


def test_quarantine_partitions_the_input(spark, tmp_path):
    r = tables.readings(spark, D)
    root = str(tmp_path / "q")
    quality.write_quarantine(r, root)
    clean, rejected = quality.clean_rows(spark, root), quality.rejected_rows(spark, root)
    assert clean.columns == r.columns
    assert rejected.filter(F.col("reason").isNull()).count() == 0
    both = clean.unionByName(rejected.drop("reason"))
    assert both.exceptAll(r).count() == 0 and r.exceptAll(both).count() == 0
    assert quality_plans.quarantine_bad_readings(spark, D).count() == rejected.count()


def test_heavy_hitters_bounds(spark):
    r = tables.readings(spark, D)
    n = r.count()
    exact = {x.location: x["count"] for x in r.groupBy("location").count().collect()}
    got = {x.location: x.rows_estimate for x in approx.heavy_hitter_locations(spark, D).collect()}
    for loc, c in exact.items():
        if c >= 0.01 * n:
            assert loc in got
        if c < 0.009 * n:
            assert loc not in got
    for loc, est in got.items():
        assert abs(est - exact[loc]) <= 0.001 * n


def test_distinct_locations_within_error(spark):
    got = {(x.country, x.day): x.locations for x in approx.approx_distinct_locations(spark, D).collect()}
    from airshed.operators.transform import with_epoch_seconds
    from airshed.functions.timeparse import utc_day
    t = with_epoch_seconds(tables.readings(spark, D)).filter(
        F.col("date_unix").isNotNull() & F.col("location").isNotNull())
    exact = {(x.country, x.day): x.n for x in t.groupBy("country", utc_day(F.col("date_unix")).alias("day"))
             .agg(F.countDistinct("location").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n <= 100 else abs(got[k] - n) <= 0.05 * n


def test_city_key_ignores_case_space_and_composition(spark):
    # Made-up spellings of one city: case, padding and a decomposed accent.
    composed = "Vélford"
    names = [composed, composed.upper(), "  " + composed + " ", unicodedata.normalize("NFD", composed)]
    df = spark.createDataFrame([(n,) for n in names], "city string")
    keys = {r[0] for r in df.select(quality.city_key(F.col("city"))).collect()}
    assert keys == {"vélford"}


def test_upsert_then_rerun_equals_single_run(spark):
    once = jobs.aqi_on_upload(spark, sf_dir("sf0.001"))
    twice = jobs.upsert_combined_by_file(spark, sf_dir("sf0.001"))
    assert once.count() == twice.count() == twice.select("file_name", "line_no").distinct().count()
