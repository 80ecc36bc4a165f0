"""Periodic runs in texts: stretches in which the same few words come again and again.

The suffixes of a text are united into classes by descending common prefix,
as a spanning tree takes its edges.  Each class keeps its positions in order.
When two classes meet, positions that become neighbours at a distance within
their common prefix begin a stretch with just that distance as its period.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import by_bytes

LEAST_WORDS = 24
LEAST_TIMES = 3
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeated_suffixes(x: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next ``least`` (a power of two) symbols occur again: in suffix order, and their classes.

    Prefixes are compared at doubling lengths; a position is settled once its
    prefix is unique.  ``x`` must end with a symbol that occurs only once.
    """
    order = np.argsort(x)
    key, rank, slots = x[order], np.empty(len(x), np.int64), np.arange(len(x))
    again = classes = slots[:0]
    length = 1
    while len(slots):
        new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(new, len(key)))
        first = np.repeat(slots[new], sizes)  # the first slot of a class is its rank
        rank[order[slots]] = first
        open_ = np.repeat(sizes > 1, sizes)
        slots = slots[open_]
        if length == least:
            again, classes = slots, first[open_]
        at = order[slots]
        key = rank[at] * len(x) + rank[at + length]
        by_key = np.argsort(key)
        order[slots], key = at[by_key], key[by_key]
        length *= 2
    return order[again], classes


def common_prefixes(x: list[int], order: np.ndarray, classes: np.ndarray, least: int) -> np.ndarray:
    """How many symbols each suffix shares with the one before it in its class (0 for a class's first)."""
    shared = np.zeros(len(order), np.int64)
    inner = np.flatnonzero(classes[1:] == classes[:-1]) + 1
    inner = inner[np.argsort(order[inner])]
    last, n, found = -1, 0, []
    for i, j in zip(order[inner].tolist(), order[inner - 1].tolist()):
        # The next suffix of a text shares at most one symbol less.
        n = max(n - 1, least) if i == last + 1 else least
        while x[i + n] == x[j + n]:
            n += 1
        found.append(n)
        last = i
    shared[inner] = found
    return shared


def find_runs(x: np.ndarray, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in ``x``, by start and period.

    A run has at least ``least`` symbols and ``times`` periods, and no
    neighbouring symbol goes on with its period.  ``x`` must end with a symbol
    that occurs only once.
    """
    seed = 1 << ((least * (times - 1) + times - 1) // times).bit_length() - 1  # any run shares as much
    order, classes = repeated_suffixes(x, seed)
    if not len(order):
        return []
    x = x.tolist()
    shared = common_prefixes(x, order, classes, seed)
    edges = np.flatnonzero(shared)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    root = list(range(len(order)))
    places = [[i] for i in order.tolist()]
    runs = []

    def find(a: int) -> int:
        while root[a] != a:
            root[a] = a = root[root[a]]
        return a

    def meet(i: int, j: int, n: int) -> None:
        period = j - i
        if n >= period * (times - 1) and n + period >= least and x[i - 1] != x[j - 1]:
            runs.append((i, n + period, period))

    for edge, n in zip(edges.tolist(), shared[edges].tolist()):
        a, b = find(edge - 1), find(edge)
        if len(places[a]) < len(places[b]):
            a, b = b, a
        many, few = places[a], places[b]
        root[b], places[b] = a, None
        for k, i in enumerate(few):
            at = bisect_left(many, i)
            if at and (k == 0 or few[k - 1] < many[at - 1]):
                meet(many[at - 1], i, n)
            if at < len(many) and (k + 1 == len(few) or few[k + 1] > many[at]):
                meet(i, many[at], n)
        if len(few) < 8:
            for i in few:
                insort(many, i)
        else:
            many += few
            many.sort()  # two sorted stretches: one pass
    return sorted((start, length, period) for start, length, period in runs)


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_WORDS,
                  times: int = LEAST_TIMES) -> DataFrame:
    """``key``, ``runs`` and ``collapsed`` of every row.

    ``runs`` lists the text's periodic stretches of words as structs of
    ``start`` (word number from 0), ``length`` and ``period``, by start and
    period.  ``collapsed`` is the text with only the first period of each run,
    its words joined by one space.  Words are separated by white space (space,
    tab to carriage return).  A null text has no words; repeated rows stay.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit(""))
                       .cast("binary").alias("text"))

    def collapse(batches):
        for batch in by_bytes(batches):
            split = [raw.split() for raw in batch.column(1).to_pylist()]
            numbers: dict[bytes, int] = {}
            coded = []
            for n, words in enumerate(split):
                of_text = np.fromiter((numbers.setdefault(w, len(numbers) + 1) for w in words), np.int64, len(words))
                coded += [of_text + (n << 32), [n << 32]]  # the text's number, then the word's or 0 at its end
            ends = np.cumsum([len(words) + 1 for words in split])
            runs = [[] for _ in split]
            for start, length, period in find_runs(np.concatenate(coded), least, times):
                n = int(np.searchsorted(ends, start, "right"))
                runs[n].append((start - int(ends[n]) + len(split[n]) + 1, length, period))
            for words, found in zip(split, runs):
                for start, length, period in reversed(found):
                    words[start + period:start + length] = [None] * (length - period)
            collapsed = [b" ".join(filter(None, words)) for words in split]
            records = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
            yield pa.record_batch([batch.column(0), pa.array(records, pa.list_(RUN)),
                                   pa.array(collapsed, pa.binary())], ["key", "runs", "collapsed"])

    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(
        collapse, f"key {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    return found.select(F.col("key").alias(key), "runs", F.col("collapsed").cast("string").alias("collapsed"))


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's number of runs, its most repetitive one, and hashes of all runs and of the collapsed text.

    The most repetitive run has the greatest length for its period; ties go to
    the smallest start, then period.
    """
    worst = F.expr("""aggregate(runs, runs[0], (best, run) ->
        if(run.length * best.period > best.length * run.period, run, best))""")
    listed = F.expr("""array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')""")
    return (collapse_runs(docs, key, text)
            .withColumn("worst", F.when(F.size("runs") > 0, worst))
            .select(key, F.size("runs").cast("long").alias("n_runs"), "worst.start", "worst.length", "worst.period",
                    F.expr("1000 * worst.length div worst.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
