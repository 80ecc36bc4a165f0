"""Approximate and sampled summaries that stay one pass and mergeable.

Percentiles use Spark's ``percentile_approx`` (a mergeable quantile summary
per group), distinct counts use DataSketches HLL sketches (exact in their
small-cardinality list mode, a few percent off beyond), and heavy hitters
are partial aggregates whose per-task results are merged, so no group's
raw rows ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.timeparse import utc_day
from airshed.operators.transform import filter_pollutants, with_epoch_seconds

PERCENTILE_ACCURACY = 10000  # rank error at most n / 10000
HLL_LG_K = 14                # relative standard error about 0.8 %


def approx_city_percentiles(readings: DataFrame) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile per city and pollutant."""
    kept = filter_pollutants(readings).filter(F.col("value").isNotNull())
    g = kept.groupBy("city", "parameter").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("_p"))
    return g.select("city", "parameter", "n", F.col("_p")[0].alias("p50"),
                    F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"))


def approx_distinct_locations(readings: DataFrame) -> DataFrame:
    """Estimated distinct stations and exact rows per (country, UTC day)."""
    t = with_epoch_seconds(readings).filter(F.col("date_unix").isNotNull()
                                            & F.col("location").isNotNull())
    g = t.groupBy("country", utc_day(F.col("date_unix")).alias("day")).agg(
        F.hll_sketch_agg("location", HLL_LG_K).alias("_sk"), F.count(F.lit(1)).alias("rows"))
    return g.select("country", "day", F.hll_sketch_estimate("_sk").alias("locations"), "rows")


def heavy_hitter_locations(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Stations delivering at least ``share`` of all readings, with their row counts.

    One scan: per-task partial counts per location are merged by the
    shuffle; the total is the sum of those counts, taken as a scalar
    subquery over the same (reused) aggregate.
    """
    counts = readings.groupBy("location").agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = counts.select(F.sum("rows_estimate")).scalar()
    return counts.filter(F.col("rows_estimate") >= F.lit(share) * total)


def stratified_sample(readings: DataFrame, fraction: float = 0.01, seed: int = 7,
                      stratum: str = "parameter") -> DataFrame:
    """About ``fraction`` of every stratum (NULL a stratum of its own), each stratum represented.

    A row is kept when a seeded hash of its content falls below
    ``fraction``; the hash is deterministic, so a retried task keeps the same
    rows.  The row with the smallest hash of each stratum is kept as well, so
    no stratum is left out; that adds at most one row per stratum.  Those rows
    are found again by their hash.  There is one hash a stratum, so the hashes go
    to the rows and the rows are never shuffled.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in readings.columns])
    tagged = readings.withColumn("_h", h)
    unit = F.pmod(F.col("_h"), F.lit(1_000_000)) / 1_000_000.0
    firsts = tagged.groupBy(stratum).agg(F.min("_h").alias("_first")).select("_first").distinct()
    joined = tagged.alias("_r").join(F.broadcast(firsts), F.col("_h") == F.col("_first"), "left")
    return (joined.filter((unit < fraction) | (F.col("_h") == F.col("_first")))
            .select(*[F.col(f"_r.{c}") for c in readings.columns]))
