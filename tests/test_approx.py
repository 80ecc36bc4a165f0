"""Approximate queries stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from airshed.operators.approx import stratified_sample
from airshed.plans import approx
from airshed.sources import tables
from conftest import sf_dir


def test_percentile_ranks_within_tolerance(spark):
    d = sf_dir("sf0.001")
    got = {(r.city, r.parameter): r for r in approx.approx_city_percentiles(spark, d).collect()}
    r = tables.readings(spark, d).filter(F.col("parameter").isin("o3", "no2", "co", "pm10", "pm25")
                                         & F.col("value").isNotNull())
    groups = {}
    for row in r.select("city", "parameter", "value").collect():
        groups.setdefault((row.city, row.parameter), []).append(row.value)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        g = got[k]
        assert g.n == n
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            slack = max(1, 0.01 * n)
            assert lo - slack <= q * n <= hi + slack, (k, q, v)


def test_stratified_sample_rates(spark):
    d = sf_dir("sf0.001")
    s = approx.stratified_sample(spark, d)
    sizes = {r.parameter: r["count"] for r in tables.readings(spark, d).groupBy("parameter").count().collect()}
    got = {r.parameter: r["count"] for r in s.groupBy("parameter").count().collect()}
    assert set(got) == set(sizes)
    for p, n in sizes.items():
        k = got.get(p, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2, (p, n, k)


def test_stratified_sample_shuffles_no_rows(spark):
    rows = spark.range(1000).selectExpr("id", "id % 3 AS parameter").repartition(3)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        plan = stratified_sample(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
