"""Finds documents that hold benchmark items.

Every document is cut into passages, each a query to an index of the benchmark
items.  Of all items retrieved, the words that the document holds around one of
these passages are counted, in order or in runs of five or more, for the question
(the item's first line) and the answer (the rest) alike.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.batches import by_bytes, texts
from airshed.llm.benchmark_index import WORD, BenchmarkIndex
from airshed.sources.tables import read_table

PASSAGE_WORDS = 128
PIECE_WORDS = 64  # longer items are indexed in pieces, so that a passage can hold one
LEAST_SCORE = 0.3  # a piece cut in two by a passage border still has half its score in one of them
OVERLAP = 0.8
RUN_WORDS = 5
MATCHED_BYTES = 1 << 20  # of texts matched at a time
INDEX_CHARS = 32 << 20  # of benchmark text in one index, about 500 MB in a Python worker at most


class BenchmarkMatcher:
    """Matches texts against benchmark ``items`` of (id, text)."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.words, self.question = [], [], []
        pieces, self.owner = [], []
        for item_id, text in items:
            words = WORD.findall(text.lower())
            if not words:
                continue
            self.owner += [len(self.ids)] * -(-len(words) // PIECE_WORDS)
            pieces += [words[i:i + PIECE_WORDS] for i in range(0, len(words), PIECE_WORDS)]
            self.ids.append(item_id)
            self.words.append(words)
            lines = [n for n in map(len, map(WORD.findall, text.split("\n"))) if n]
            self.question.append(lines[0])
        self.index = BenchmarkIndex(pieces)

    def find(self, batch: list[str]) -> list[tuple[int, int, float, float, float, float]]:
        """(text number, item id, best score, overlap, question overlap, answer overlap) of all matches."""
        lists = [WORD.findall(t.lower()) for t in batch]
        sizes = np.array([len(w) for w in lists], np.int64)
        known = self.index.vocabulary
        term = np.concatenate([np.fromiter(map(known.get, w, repeat(-1)), np.int64, len(w)) for w in lists])
        text = np.repeat(np.arange(len(lists)), sizes)
        place = np.arange(len(term)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        before = np.concatenate([[0], np.cumsum(-(-sizes // PASSAGE_WORDS))])
        passage = before[text] + place // PASSAGE_WORDS
        n = max(1, len(known))
        pair = np.unique((passage * n + term)[term >= 0])
        hit, piece, score = self.index.search(pair // n, pair % n, LEAST_SCORE)
        found: dict[tuple[int, int], list[tuple[int, float]]] = {}
        number = np.searchsorted(before, hit, side="right") - 1
        for i, p, start, s in zip(number.tolist(), piece.tolist(), ((hit - before[number]) * PASSAGE_WORDS).tolist(), score.tolist()):
            found.setdefault((i, self.owner[p]), []).append((start, s))
        out = []
        for (i, item), passages in sorted(found.items()):
            words, q = self.words[item], self.question[item]
            spans: list[list[int]] = []
            for start, _ in sorted(passages):
                # An item that reaches into the passage lies in here.
                a, b = max(0, start - len(words)), start + PASSAGE_WORDS + len(words)
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = b
                else:
                    spans.append([a, b])
            overlap, *parts = max(self.shares(words, q, lists[i][a:b]) for a, b in spans)
            if overlap >= OVERLAP:
                out.append((i, self.ids[item], max(s for _, s in passages), overlap, *parts))
        return out

    def shares(self, words: list[str], q: int, text: list[str]) -> tuple[float, float, float]:
        """Shares of an item, its question (the first ``q`` words) and its answer that the text has."""
        held = self.held(words, text)
        n, found = len(words), (int(held.sum()), int(held[:q].sum()))
        known = set(text)
        if RUN_WORDS <= n > found[0] and sum(w in known for w in words) >= OVERLAP * n:
            found = max(found, self.aligned(words, q, text))
        return found[0] / n, found[1] / q, (found[0] - found[1]) / (n - q) if n > q else found[0] / n

    def aligned(self, words: list[str], q: int, text: list[str]) -> tuple[int, int]:
        """How many words of an item, and of its question, the text has in order.

        Changed and missing words cost nothing, an extra word in the text as much
        as a match gains, and going on elsewhere in the text as much as a run.
        """
        code = {w: k for k, w in enumerate(words)}
        there = np.array([code.get(w, -1) for w in text], np.int64)
        # One number holds the score, then the words found, then those of the question.
        bits = len(words).bit_length()
        point = 1 << 2 * bits
        extra = np.arange(len(text) + 1) * point
        best = np.zeros(len(text) + 1, np.int64)  # by the number of text words passed
        for k, word in enumerate(words):
            on = best[:-1] + (there == code[word]) * (point + (1 << bits) + (k < q))
            best[1:] = np.maximum(best[1:], on)
            best = np.maximum.accumulate(best + extra) - extra
            best = np.maximum(best, best.max() - RUN_WORDS * point)
        top = int(best.max()) % point
        return top >> bits, top % (1 << bits)

    def held(self, words: list[str], text: list[str]) -> np.ndarray:
        """Which words of an item lie in a run that the text has; an item shorter than a run must be there whole."""
        size = min(RUN_WORDS, len(words))
        runs = set(zip(*(text[k:] for k in range(size))))
        held = np.zeros(len(words), bool)
        for k in range(len(words) - size + 1):
            if tuple(words[k:k + size]) in runs:
                held[k:k + size] = True
        return held


def matchers(benchmark: DataFrame):
    """Broadcast matchers that together hold all items, each of bounded size."""
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    parts = int((rows.agg(F.sum(F.length("text"))).first()[0] or 0) // INDEX_CHARS) + 1
    for part in range(parts):
        chosen = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        yield benchmark.sparkSession.sparkContext.broadcast(BenchmarkMatcher([tuple(r) for r in chosen.collect()]))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark item that a document holds; clean documents have none.

    ``doc_id``, ``item_id``, ``score`` (best share of the item's own score in
    one passage), ``overlap`` (share of its words found there),
    ``question_overlap`` and ``answer_overlap``.  Null and empty texts match nothing.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "item_id", "score", "overlap", "question_overlap", "answer_overlap"]
    found = None
    for matcher in matchers(benchmark):
        def match(batches, matcher=matcher):
            for batch in by_bytes(batches, most=MATCHED_BYTES):
                hits = matcher.value.find(texts(batch))
                number, *columns = zip(*hits) if hits else [()] * 6
                yield pa.record_batch([batch.column(0).take(pa.array(number, pa.int64())), pa.array(columns[0], pa.int64()),
                                       *(pa.array(c, pa.float64()) for c in columns[1:])], names)

        part = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
            match, f"doc_id {kind}, item_id long, " + ", ".join(f"{n} double" for n in names[2:]))
        found = part if found is None else found.union(part)
    return found


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, unchanged."""
    names, column = docs.columns, docs.columns.index("text")
    for matcher in matchers(benchmark):
        def clean(batches, matcher=matcher):
            for batch in by_bytes(batches, column, MATCHED_BYTES):
                hit = {h[0] for h in matcher.value.find(texts(batch, column))}
                yield batch.filter(pa.array([i not in hit for i in range(batch.num_rows)], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs.select(*names)


def document_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items held by documents."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
