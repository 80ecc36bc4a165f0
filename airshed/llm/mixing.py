"""Mixing sources to target weights by hash thresholds, without sorting documents.

A document's hash decides how early it enters the mix.  Words are summed by
source and leading hash bits, the bucket that crosses the source's budget is
found, and only that bucket is summed again by its next bits.  The result is
one threshold a source; documents below it are taken once more than the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.session import stored
from airshed.sources.tables import read_table

WEIGHTS = (1.0, 2.0, 3.0)
MOST_REPEATS = 3
LEVEL_BITS = 10  # buckets a source: 1024 on each level
LEVELS = 4
BROADCAST_SOURCES = 100_000  # rows of a few numbers and a name; more sources are joined by shuffling


def word_count(text: Column) -> Column:
    """Words between white space (space, tab and line breaks); 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def place(docs: DataFrame, key: str, text: str) -> Column:
    """A row's place in the order of entry: a hash of ``LEVELS * LEVEL_BITS`` bits.

    Rows without a key are told apart by where they lie in the table.
    """
    known = F.coalesce(docs[key].cast("string"), F.concat(F.lit("row "), F.monotonically_increasing_id()))
    return F.shiftrightunsigned(F.xxhash64(known, F.length(docs[text])), 64 - LEVELS * LEVEL_BITS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most: int = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` to ``source, source_size``: the words that the mix wants of each source.

    Sources in code-point order, null last, get the weights in turn.  They
    share all words by weight; a target stops at ``most`` times its source's
    size and the rest is shared again.  With sources in order of size by
    weight, those at their stop come first, so running sums find them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    stop = most * F.col("source_size")
    by_ratio = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("stop").over(before), F.lit(0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rate = F.max(F.when(F.col("stop") > F.col("weight") * F.col("rate"), F.col("rate"))).over(every)
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
            .withColumn("stop", stop).withColumn("rate", left / open_weight)
            .withColumn("target", F.coalesce(F.least(F.col("stop"), F.col("weight") * rate),
                                             F.col("stop")).cast("double"))
            .select("source", "source_size", "target"))


def mix_thresholds(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """One row a source: ``source_size``, ``target``, ``rounds`` and ``threshold``.

    ``sized`` has ``source``, ``size`` and ``place``.  Each document is taken
    ``rounds`` times, and once more if its place is below the threshold.
    """
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    few = sizes.count() <= BROADCAST_SOURCES
    rounds = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    found = (source_targets(sizes, weights).withColumn("rounds", rounds)
             .withColumn("budget", F.col("target") - F.col("rounds") * F.col("source_size"))
             .withColumn("threshold", F.lit(0).cast("long")))
    for level in range(1, LEVELS + 1):
        shift = (LEVELS - level) * LEVEL_BITS
        # Only documents in the bucket that the last level left open.
        f, s = (F.broadcast(found) if few else found).alias("f"), sized.alias("s")
        inside = (F.shiftright("s.place", shift + LEVEL_BITS) == F.shiftright("f.threshold", shift + LEVEL_BITS))
        buckets = (s.join(f, F.col("s.source").eqNullSafe(F.col("f.source")) & inside)
                   .groupBy("f.source", "f.budget", F.shiftright("s.place", shift).alias("bucket"))
                   .agg(F.sum("s.size").alias("words")))
        running = Window.partitionBy("source").orderBy("bucket")
        crossing = (buckets.withColumn("reached", F.sum("words").over(running))
                    .where(F.col("reached") > F.col("budget"))
                    .groupBy("source").agg(F.min_by(F.struct("bucket", "reached", "words"), "bucket").alias("b")))
        b = crossing.select(F.col("source").alias("of"), "b.*")
        found = found.join(b, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "rounds",
            (F.col("budget") - F.coalesce(F.col("reached") - F.col("words"), F.lit(0))).alias("budget"),
            F.coalesce(F.shiftleft("bucket", shift), F.col("threshold")).alias("threshold"), "words")
        if level < LEVELS:
            found = found.drop("words")
    # The last bucket holds one document: in if that comes nearer to the target.
    nearer = F.coalesce(F.col("words") < 2 * F.col("budget"), F.lit(False)).cast("long")
    found = found.select("source", "source_size", "target", "rounds", (F.col("threshold") + nearer).alias("threshold"))
    found = stored(found, "mix-thresholds")
    return F.broadcast(found) if few else found


def with_times(placed: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``times`` (how often the row is taken) to rows with a place."""
    t = thresholds.withColumnRenamed("source", "of")
    return (placed.join(t, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("times", F.col("rounds") + (F.col("place") < F.col("threshold")).cast("long"))
            .drop("of", "rounds", "threshold"))


def sized_rows(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``key``, ``source``, ``size`` and ``place`` of every row, kept in the shared work folder."""
    return stored(docs.select(docs[key].alias("key"), docs[source].alias("source"), word_count(docs[text]).alias("size"),
                              place(docs, key, text).alias("place")), "mix-sizes")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The mixed documents: rows of ``docs`` as often as the mix takes them.

    Whole documents are taken, up to three times each, so a source misses its
    target by half a document at most; rows equal in key and length are taken
    together.  An empty table stays empty.
    """
    thresholds = mix_thresholds(sized_rows(docs), weights)
    placed = docs.select(F.struct(*docs.columns).alias("doc"), docs["source"].alias("source"),
                         place(docs, "doc_id", "text").alias("place"))
    times = F.col("times").cast("int")
    return (with_times(placed, thresholds)
            .select("doc", F.explode(F.when(times > 0, F.sequence(F.lit(1), times)))).select("doc.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document."""
    sized = sized_rows(read_table(spark, data_dir, "documents"))
    return with_times(sized, mix_thresholds(sized)).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target",
        (F.col("times") * F.col("size")).alias("taken"), "source")
