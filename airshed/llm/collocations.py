"""Phrase collocation mining: words that stand together far more often than by chance.

Texts are turned into word numbers block by block.  Only words that are
frequent enough to be part of a result get a number for the whole corpus, so
a phrase packs into a few bytes.  Each block counts its phrases in a counting
quotient filter, cut into ranges of quotients; the filters of a range are
merged in one task, whose size the number of ranges bounds.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm.batches import by_bytes
from airshed.llm.quotient_filter import added, joined, merge, pack, split
from airshed.session import stored
from airshed.sources.tables import read_table

LEAST_COUNT = 10
COVERED_PERCENT = 50
KEPT = 2000

# Bytes of a text: A-Z in lower case, a tab as a space, and 0xff, which no text holds, where a piece ends.
BYTES = bytearray(bytes(range(256)).lower())
BYTES[0x09] = 0x20
for mark in b".,;:!?\x0a\x0b\x0c\x0d":
    BYTES[mark] = 0xFF
BYTES = bytes(BYTES)

BLOCK_WORDS = 1 << 20
RANGE_WORDS = 1 << 21  # words of the corpus for each range of quotients
NUMBER_BUCKETS = 1024


class Numbers(dict):
    """Numbers of words from 1 on, in order of first sight over all languages of a block; a piece's end is 0."""

    def __init__(self, words: list[tuple[str, bytes]], lang: str):
        super().__init__({b"\xff": 0})
        self.words, self.lang = words, lang

    def __missing__(self, word: bytes) -> int:
        self.words.append((self.lang, word))
        number = self[word] = len(self.words)
        return number


def number_words(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Blocks of texts as word numbers, and the words of each block.

    A row holds either a block's ``numbers`` (4 bytes each) or one of its
    words: ``lang``, ``word``, its ``number`` and count ``n``.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    names = ["block", "lang", "word", "number", "n", "numbers"]

    def number(batches):
        words, by_lang, parts = [], {}, []

        def block():
            name, numbers = uuid.uuid4().hex, np.concatenate(parts)
            counts = np.bincount(numbers, minlength=len(words) + 1)[1:]
            yield pa.record_batch([pa.array([name]), pa.nulls(1, pa.string()), pa.nulls(1, pa.binary()),
                                   pa.nulls(1, pa.int32()), pa.nulls(1, pa.int64()),
                                   pa.array([numbers.tobytes()], pa.binary())], names)
            yield pa.record_batch([pa.array([name] * len(words), pa.string()),
                                   pa.array([x for x, _ in words], pa.string()),
                                   pa.array([x for _, x in words], pa.binary()),
                                   pa.array(np.arange(1, len(words) + 1, dtype=np.int32)), pa.array(counts),
                                   pa.nulls(len(words), pa.binary())], names)

        for batch in by_bytes(batches):
            for name, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen = by_lang.get(name)
                if seen is None:
                    seen = by_lang[name] = Numbers(words, name)
                found = raw.translate(BYTES).replace(b"\xff", b" \xff ").split(b" ")
                found.append(b"\xff")
                parts.append(np.fromiter(map(seen.__getitem__, filter(None, found)), "<i4"))
            if sum(map(len, parts)) >= BLOCK_WORDS:
                yield from block()
                words, by_lang, parts = [], {}, []
        if parts:
            yield from block()

    return rows.mapInArrow(number, "block string, lang string, word binary, number int, n long, numbers binary")


def frequent_words(words: DataFrame, least: int) -> DataFrame:
    """``id`` (from 1 on), ``lang``, ``word`` and ``f`` of the words that occur ``least`` times in a language."""
    often = words.groupBy("lang", "word").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("lang", "word"))
    return (often.withColumn("bucket", F.pmod(F.xxhash64("lang", "word"), F.lit(NUMBER_BUCKETS)))
            .select(((place - 1) * NUMBER_BUCKETS + F.col("bucket") + 1).alias("id"), "lang", "word", "f"))


def count_phrases(blocks: DataFrame, ids: DataFrame, width: int, ranges: int, least: int) -> DataFrame:
    """Word numbers ``a``, ``b``, ``c`` (0: none) and count ``f`` of the phrases that occur ``least`` times.

    ``blocks`` holds the ``numbers`` of each ``block``, ``ids`` the corpus ``id`` of
    a ``number`` in a block (``in_block``).  ``ranges`` is a power of two up to ``2**width``.
    """
    size = (1 << width) // ranges

    def count(texts, known):
        numbers = np.frombuffer(texts.column("numbers")[0].as_buffer(), "<i4") if len(texts) else np.zeros(1, "<i4")
        word = np.zeros(int(numbers.max()) + 1, np.uint64)
        word[known.column("number").to_numpy()] = known.column("id").to_numpy()
        x = np.append(word[numbers], np.zeros(1, np.uint64))
        two = np.flatnonzero((x[:-1] > 0) & (x[1:] > 0))
        three = two[x[two + 2] > 0]
        third = np.concatenate([np.zeros(len(two), np.uint64), x[three + 2]])
        at = np.concatenate([two, three])
        entries = added(*split(x[at], x[at + 1], third, width), np.ones(len(at), np.int64), width)
        cuts = np.searchsorted(entries[0], np.arange(0, ranges + 1, dtype=np.uint64) * np.uint64(size)).tolist()
        filled = [i for i in range(ranges) if cuts[i + 1] > cuts[i]]
        packed = [pack(*(e[cuts[i]:cuts[i + 1]] for e in entries), i * size, size, width) for i in filled]
        return pa.table([pa.array(filled, pa.int32()), pa.array(packed, pa.binary())], ["part", "filter"])

    def total(table):
        quotient, rest, n = merge(table.column("filter").to_pylist(), width)
        often = n >= least
        words = joined(quotient[often], rest[often], width)
        return pa.table([*(pa.array(w.astype(np.int64)) for w in words), pa.array(n[often])], ["a", "b", "c", "f"])

    filters = blocks.groupBy("block").cogroup(ids.groupBy("in_block")).applyInArrow(count, "part int, filter binary")
    return filters.groupBy("part").applyInArrow(total, "a long, b long, c long, f long")


def score_phrases(phrases: DataFrame, words: DataFrame, sizes: DataFrame, covered: int, kept: int) -> DataFrame:
    """Scores, covers and ranks phrases; see ``mine_collocations``."""
    f = words.select("id", "f")
    two = phrases.where("c = 0").select("a", "b", "f")
    three = phrases.where("c > 0")

    def of_word(column, name):
        return f.select(F.col("id").alias(column), F.col("f").alias(name))

    longer = (three.select("a", "b", "f").union(three.select("b", "c", "f"))
              .groupBy("a", "b").agg(F.max("f").alias("longer")))
    pairs = (two.join(longer, ["a", "b"], "left").where(F.expr(f"longer is null or 100 * longer < {covered} * f"))
             .join(of_word("a", "l"), "a").join(of_word("b", "r"), "b")
             .select("a", "b", F.lit(0).cast("long").alias("c"), "f", F.array(F.struct("l", "r")).alias("cuts")))
    triples = (three.join(two.withColumnRenamed("f", "l2"), ["a", "b"])
               .join(two.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("f").alias("r1")), ["b", "c"])
               .join(of_word("a", "l1"), "a").join(of_word("c", "r2"), "c")
               .select("a", "b", "c", "f", F.array(F.struct(F.col("l1").alias("l"), F.col("r1").alias("r")),
                                                   F.struct(F.col("l2").alias("l"), F.col("r2").alias("r")))
                       .alias("cuts")))
    # Products of counts pass 64 bits; decimals of 38 digits hold them exactly.
    scored = pairs.union(triples).select("a", "b", "c", F.col("f").alias("count"), F.expr("""
        array_min(transform(cuts, (x, i) -> struct(
          cast(1000000 as decimal(7,0)) * cast(f as decimal(15,0)) * cast(f as decimal(15,0))
            div (cast(x.l as decimal(15,0)) * cast(x.r as decimal(15,0))) as score,
          i as k, x.l as l, x.r as r)))""").alias("s")).select("a", "b", "c", "count", "s.score", "s.l", "s.r")
    first = words.select(F.col("id").alias("a"), "lang", F.col("word").alias("w1"))
    by_lang = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("count"))
    best = scored.join(first, "a").withColumn("place", F.rank().over(by_lang)).where(F.col("place") <= kept)
    spelt = (best.join(words.select(F.col("id").alias("b"), F.col("word").alias("w2")), "b")
             .join(words.select(F.col("id").alias("c"), F.col("word").alias("w3")), "c", "left")
             .withColumn("phrase", F.concat_ws(" ", *(F.col(w).cast("string") for w in ("w1", "w2", "w3")))))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("count"), "phrase"))
    return (spelt.withColumn("rank", rank.cast("long")).where(F.col("rank") <= kept).join(sizes, "lang")
            .select("lang", "rank", "phrase", "count", "l", "r", "n", "score"))


def mine_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT,
                      covered: int = COVERED_PERCENT, kept: int = KEPT) -> DataFrame:
    """The strongest phrases of two or three words in each language.

    Texts are lower-cased (A-Z), cut at ``.,;:!?`` and line breaks, and split
    into words at spaces and tabs.  A phrase that occurs ``least`` times is
    cut into two parts, ``l`` and ``r`` occurrences strong, where its score
    ``floor(1000000 * count² / (l * r))`` is lowest.  A phrase goes if a longer
    one around it has at least ``covered`` percent of its count.  Returns
    ``lang``, ``rank`` (the first ``kept`` by score, count and phrase),
    ``phrase``, ``count``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``.  A null language counts as ``und``, a null text as empty.
    """
    numbered = stored(number_words(docs, text, lang), "word-numbers")
    all_words = numbered.where("numbers is null")
    sizes = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = stored(frequent_words(all_words, least), "frequent-words")
    n_words, last = sizes.agg(F.sum("n")).first()[0] or 0, words.agg(F.max("id")).first()[0] or 0
    ranges = 1 << (n_words // RANGE_WORDS).bit_length()
    width = max(int(last).bit_length(), ranges.bit_length())
    blocks = numbered.where("numbers is not null").select("block", "numbers")
    ids = all_words.join(words, ["lang", "word"]).select(F.col("block").alias("in_block"), "number", "id")
    phrases = stored(count_phrases(blocks, ids, width, ranges, least), "phrases")
    return score_phrases(phrases, words, sizes, covered, kept)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return mine_collocations(read_table(spark, data_dir, "documents")).select(
        "lang", "rank", "phrase", F.col("count").alias("a"), "l", "r", "n", "score")
