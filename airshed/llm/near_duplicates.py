"""Near-duplicate classes of documents by banded BagMinHash signatures.

Equal texts are one node.  Nodes that share a band of their signatures form a
bucket; each is compared with the bucket's leader only, so a bucket of n nodes
costs n comparisons at most.  The first leader is the node that shares most
buckets, which in a group of edited copies is the text they come from.  Then
the components that a bucket still holds meet through one node each, and in a
small bucket all nodes of different components meet.  In larger buckets, nodes
of different components meet if their rarest shingles leave room for a link, so
none is missed.  A link counts if the bags of five-word shingles overlap by 0.8
or more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.bag_minhash import PLACES, occurrences, shingle_bags, signatures, similarity
from airshed.llm.batches import by_bytes, texts
from airshed.llm.perfect_hash import mixed
from airshed.operators.components import connected_components
from airshed.session import stored
from airshed.sources.tables import read_table

SIMILARITY = 0.8
LEADERS = 3  # a node is first compared with those of highest rank
FEW = 16  # nodes of a bucket that all meet; 15 comparisons a node at most
COUNTERS = 1 << 20  # shingles are counted by hash, so that the counts have a fixed size
BAND_PLACES = 5  # at 0.8 a pair shares one of 25 bands with probability 0.99995


def text_hash(text):
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def signed(docs: DataFrame) -> DataFrame:
    """``row``, ``node`` (hash of the text), ``doc_id``, ``buckets`` and ``bag`` of every row, stored."""
    def sign(batches):
        for batch in by_bytes(batches, 2, 2 << 20):
            found = shingle_bags(texts(batch, 2))
            buckets = bands(signatures(*found, batch.num_rows))
            width = buckets.shape[1]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.ListArray.from_arrays(
                np.arange(0, batch.num_rows * width + 1, width, dtype=np.int32), buckets.ravel()),
                pa.array(occurrences(*found, batch.num_rows), pa.binary())], ["node", "doc_id", "buckets", "bag"])

    rows = docs.select(text_hash(docs["text"]).alias("node"), docs["doc_id"], docs["text"].cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    out = rows.mapInArrow(sign, f"node long, doc_id {kind}, buckets array<long>, bag binary")
    return stored(out.withColumn("row", F.monotonically_increasing_id()), "signatures")


def bands(signature: np.ndarray) -> np.ndarray:
    """By text one bucket for each band of its signature."""
    cut = signature.reshape(len(signature), PLACES // BAND_PLACES, BAND_PLACES)
    bucket = np.zeros(cut.shape[:2], np.uint64) + np.arange(cut.shape[1], dtype=np.uint64)
    for i in range(BAND_PLACES):
        bucket = mixed(bucket ^ cut[:, :, i], i)
    return bucket.view(np.int64)


def similar(pairs: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """The pairs ``node, leader`` whose bags overlap by at least ``least``."""
    def compare(batches):
        for batch in batches:
            ok = [similarity(x, y) >= least for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select(["node", "leader"]).filter(pa.array(ok, pa.bool_()))

    other = bags.select(F.col("node").alias("leader"), F.col("bag").alias("leader_bag"))
    both = pairs.join(bags, "node").join(other, "leader").select("node", "leader", "bag", "leader_bag")
    return stored(both.mapInArrow(compare, "node long, leader long"), "links")


def near_duplicate_nodes(rows: DataFrame, least: float = SIMILARITY, turns: int = 1) -> DataFrame:
    """``node`` and ``component`` for the nodes of ``signed`` rows that have a near duplicate.

    ``turns`` is how often components that are still apart in a bucket meet anew.
    """
    one = rows.groupBy("node").agg(F.min("row").alias("row"))
    member = rows.select("row", "buckets").join(one, "row").select("node", F.explode("buckets").alias("bucket"))
    shared = member.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    member = stored(member.join(shared, "bucket"), "buckets")
    # The large column moves once, and only nodes that meet others keep it.
    candidates = one.join(member.select("node").distinct(), "node")
    nodes = stored(rows.select("row", "bag").join(candidates, "row").select("node", "bag"), "bags")
    # Rank by buckets shared; the hash below 2**20 settles ties.
    weight = member.groupBy("node").agg(F.least(F.sum("n"), F.lit(1 << 42)).alias("w")).select(
        "node", (F.col("w") * (1 << 20) + F.shiftrightunsigned(F.xxhash64("node"), 44)).alias("rank"))
    ranked = member.join(weight, "node").select("node", "bucket", "rank")
    leader = ranked.groupBy("bucket").agg(F.max("rank").alias("top"), F.max_by("node", "rank").alias("leader"))
    best = F.slice(F.sort_array(F.collect_set(F.struct("top", "leader")), asc=False), 1, LEADERS)
    pairs = (ranked.select("node", "bucket").join(leader, "bucket").where("node <> leader")
             .groupBy("node").agg(F.explode(best).alias("l")).select("node", F.col("l.leader").alias("leader")))
    parts = joined_parts(None, similar(pairs, nodes, least))
    for turn in range(1, turns + 1):
        placed = member.join(parts, "node", "left").select(
            "node", "bucket", "n", F.coalesce("component", "node").alias("part"),
            F.xxhash64(F.lit(turn), "node", "bucket").alias("hash"))
        # One node speaks for each component in a bucket.  It meets the one of the
        # component with most nodes there, and one picked by hash.
        speaker = stored(placed.groupBy("bucket", "part").agg(
            F.max_by("node", "hash").alias("node"), F.max("hash").alias("hash"), F.count("*").alias("size")), "speakers")
        leaders = speaker.groupBy("bucket").agg(
            F.count("*").alias("n"), F.max_by("node", "size").alias("x"), F.max_by("node", "hash").alias("y")).where("n > 1")
        pairs = speaker.join(leaders, "bucket").select("node", F.explode(F.array("x", "y")).alias("leader"))
        few = placed.where(F.col("n") <= FEW)
        other = few.select("bucket", F.col("node").alias("leader"), F.col("part").alias("leader_part"))
        close = few.join(other, "bucket").where("node < leader and part <> leader_part").select("node", "leader")
        found = similar(pairs.where("node <> leader").union(close).distinct(), nodes, least)
        parts = joined_parts(parts, found)
    placed = member.where(F.col("n") > FEW).join(parts, "node", "left").select(
        "node", "bucket", F.coalesce("component", "node").alias("part"))
    mixed_buckets = placed.groupBy("bucket").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x <> y")
    apart = placed.join(mixed_buckets, "bucket").select("node", "part").distinct()
    return joined_parts(parts, similar(possible_links(stored(nodes.join(apart, "node"), "apart"), least), nodes, least))


def possible_links(apart: DataFrame, least: float) -> DataFrame:
    """Pairs ``node, leader`` of different parts, among them all whose bags overlap by ``least``.

    ``apart`` has ``node``, ``bag`` and ``part``.  With all bags in one order,
    rare values first, the first value that two bags share bounds what they
    can share at most: the rest of either bag.
    """
    def count(batches):
        held = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4") % COUNTERS, minlength=COUNTERS)
        slot = np.flatnonzero(held)
        yield pa.record_batch([pa.array(slot), pa.array(held[slot])], ["slot", "n"])

    counts = apart.select("bag").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(COUNTERS, np.int64)
    often[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    often = apart.sparkSession.sparkContext.broadcast(often)

    def begin(batches):
        for batch in batches:
            values = [np.frombuffer(bag, "<u4") for bag in batch.column(2).to_pylist()]
            sizes = np.array([len(v) for v in values], np.int64)
            # A bag that shares none of these has too few values left.
            first = sizes - np.ceil(least * sizes - 1e-6).astype(np.int64) + 1
            values = [v[np.lexsort((v, often.value[v % COUNTERS]))[:k]] for v, k in zip(values, first)]
            sent = np.array([len(v) for v in values], np.int64)
            row = np.repeat(np.arange(len(values)), sent)
            left = sizes[row] - np.arange(len(row)) + np.repeat(np.cumsum(sent) - sent, sent)
            yield pa.record_batch([pa.array(np.concatenate([*values, np.zeros(0, "<u4")]).astype(np.int64)),
                                   batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                                   pa.array(sizes[row]), pa.array(left)], ["value", "node", "part", "size", "left"])

    begun = stored(apart.select("node", "part", "bag").mapInArrow(
        begin, "value long, node long, part long, size long, left long"), "rare_values")
    across = begun.groupBy("value").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x <> y").select("value")
    begun = begun.join(across, "value")
    other = begun.select("value", *(F.col(c).alias(f"other_{c}") for c in ("node", "part", "size", "left")))
    enough = F.least("left", "other_left") >= (F.col("size") + F.col("other_size")) * (least / (1 + least)) - 1e-6
    return begun.join(other, "value").where("part <> other_part and node < other_node").where(enough).select(
        "node", F.col("other_node").alias("leader")).distinct()


def joined_parts(parts: DataFrame | None, links: DataFrame) -> DataFrame:
    """Components (``node``, ``component``) after adding ``links`` between nodes to those in ``parts``.

    At first a node is linked to ``LEADERS`` leaders at most: linking these to one
    another and the node to one of them leaves little to connect.
    """
    links = links.select(F.col("node").alias("a"), F.col("leader").alias("b"))
    if parts is None:
        own = links.groupBy("a").agg(F.collect_set("b").alias("to")).select("a", "to", F.array_min("to").alias("b"))
        return stored(connected_components(own.select("a", "b").union(
            own.select(F.explode("to").alias("a"), "b").where("a <> b").distinct())), "parts")
    of = lambda n: parts.select(F.col("node").alias(n), F.col("component").alias(f"part_{n}"))
    links = links.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        F.coalesce("part_a", "a").alias("a"), F.coalesce("part_b", "b").alias("b")).where("a <> b").distinct()
    new = stored(connected_components(links), "parts")
    moved = new.select(F.col("node").alias("component"), F.col("component").alias("to"))
    old = parts.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return stored(old.union(new.join(parts, "node", "left_anti")), "parts")


def duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``class_id`` and ``row_kept`` of every row of ``docs``.

    A class is a connected group of near duplicates; ``class_id`` is its
    smallest ``doc_id`` and exactly one of its rows is kept.  Texts without a
    word, null ones included, are copies of each other.
    """
    rows = signed(docs)
    parts = near_duplicate_nodes(rows, least)
    placed = (rows.select("row", "doc_id", "node").join(parts, "node", "left")
              .select("row", "doc_id", "node", F.coalesce("component", "node").alias("part")))
    first = placed.groupBy("part").agg(F.min("doc_id").alias("class_id"), 
                                        F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("kept"))
    return placed.join(first, "part").select("doc_id", "class_id", (F.col("row") == F.col("kept")).alias("row_kept"), "node")


def without_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One document of each class, with the columns of ``docs``."""
    kept = duplicate_classes(docs, least).where("row_kept").select(F.col("doc_id").alias("kept_id"), F.col("node").alias("kept_node"))
    same = docs["doc_id"].eqNullSafe(F.col("kept_id")) & (text_hash(docs["text"]) == F.col("kept_node"))
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return duplicate_classes(read_table(spark, data_dir, "documents")).select("doc_id", "class_id")
