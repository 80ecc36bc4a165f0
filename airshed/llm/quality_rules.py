"""Quality rules: a ledger of which rules each document fails, and policies over it.

Every rule is evaluated once.  The ledger keeps the measurements and one bit a
failed rule, so a policy (a set of rules with a version) and the effect of
leaving a rule out are bit operations over the ledger, not new passes over the
texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.batches import by_bytes, texts
from airshed.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words")

# The failing condition of each rule over the measurements; the place in this
# list is the rule's bit, so new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "upper_case": "100 * n_upper_words > 30 * n_words",
    "word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned set of rules; a document that fails one of them goes."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)

    def keeps(self) -> Column:
        return F.col("failures").bitwiseAND(F.lit(self.mask)) == 0


BASE = Policy("base", 1, ("few_words", "repeated_words"))
PROSE = Policy("prose", 1, tuple(RULES))


def repeated_words(words: list[list[bytes]]) -> np.ndarray:
    """By text, its words that lie in a 3-word window found twice or more in it."""
    sizes = np.array([len(w) for w in words], np.int64)
    text = np.repeat(np.arange(len(words)), sizes)
    out = np.zeros(len(words), np.int64)
    if len(text) < 3:
        return out
    hashes = np.fromiter((hash(w) for ws in words for w in ws), np.int64, len(text)).astype(np.uint64)
    a, b, c = hashes[:-2], hashes[1:-1], hashes[2:]
    window = (a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xC2B2AE3D27D4EB4F) + c
    inside = text[:-2] == text[2:]
    window = ((window ^ (window >> np.uint64(29))) * np.uint64(0x165667B19E3779F9)
              + text[:-2].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    at = np.flatnonzero(inside)
    order = at[np.argsort(window[at], kind="stable")]
    same = window[order][1:] == window[order][:-1]
    found = np.zeros(len(text), bool)
    for some in (order[1:][same], order[:-1][same]):
        for shift in range(3):
            found[some + shift] = True
    return np.bincount(text[found], minlength=len(words))


def measure(batch: list[str]) -> dict[str, np.ndarray]:
    """The measurements of some texts."""
    words = [t.encode().split() for t in batch]  # splits on exactly SPACE
    lines = [[x for x in t.split("\n") if x.strip(SPACE)] for t in batch]
    return {
        "n_words": [len(w) for w in words],
        "word_chars": [len(t) - sum(map(t.count, SPACE)) for t in batch],
        "n_symbols": [sum(map(t.count, SYMBOLS)) for t in batch],
        "n_dup_lines": [len(x) - len(set(x)) for x in lines],
        "n_repeat_words": repeated_words(words),
        "n_lines": [len(x) for x in lines],
        "n_upper_words": [sum(map(bytes.isupper, w)) for w in words],
    }


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, all measurements and ``failures`` (a bit for each failed rule) of every row.

    A null text counts as empty: it has no words and fails ``few_words``.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches):
        for batch in by_bytes(batches):
            found = measure(texts(batch))
            yield pa.record_batch([batch.column(0), *(pa.array(found[m], pa.int64()) for m in MEASURES)],
                                  ["key", *MEASURES])

    kind = rows.schema["key"].dataType.simpleString()
    measured = rows.mapInArrow(run, f"key {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
    failures = [F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(failures[1:], failures[0])).withColumnRenamed("key", key)


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of the policy: documents that fail it, and those that only it removes.

    The ledger is first counted by its failure bits, of which there are few.
    """
    counts = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(Policy("", 0, (r,)).mask).alias("bit"))
                                for r in policy.rules))).alias("r")
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    return (counts.select("failures", "n", rules).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(failed.bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(failed == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule ledger of all documents with the verdict of the prose policy."""
    ledger = rule_ledger(read_table(spark, data_dir, "documents"))
    return ledger.select("doc_id", *MEASURES[:5], (~BASE.keeps()).alias("base_failed"),
                         (BASE.keeps() & PROSE.keeps()).alias("kept"), "failures")
