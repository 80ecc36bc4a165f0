"""Toxicity scores from a learned lexicon, misspellings included, and the context of each hit.

The lexicon is learned from labelled documents: words that stand almost only
in toxic ones.  Hits are weighed by their
surroundings: a term in quotation marks counts as mentioned, not used, and
terms that follow each other closely count as abuse.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.batches import by_bytes, texts
from airshed.llm.samples import held_out, training_rows
from airshed.llm.typo_automaton import CODE_POINTS, TypoAutomaton
from airshed.sources.tables import read_table

WORD = re.compile(r"[^\W_]+")
QUOTES = "\"“”„«»‹›"
SAMPLE_TEXTS = 6000
NEAR_WORDS = 12
QUOTE_CHARS = 80
FEATURES = 7


def code_table(chars) -> np.ndarray:
    out = np.zeros(CODE_POINTS, bool)
    out[[ord(c) for c in chars]] = True
    return out


IS_WORD = code_table(chr(c) for c in range(CODE_POINTS) if chr(c).isalnum())
IS_QUOTE = code_table(QUOTES)


def learn_lexicon(labelled: list[tuple[str, int]], support: int = 5,
                  precision: float = 0.8) -> tuple[dict[str, float], set[str]]:
    """Terms with their strength, and words of harmless texts (never taken as misspellings).

    Counts are numbers of texts; the strength is the log odds of them, so
    much evidence makes a strong term.
    """
    toxic, clean = Counter(), Counter()
    for text, label in labelled:
        (toxic if label else clean).update(set(WORD.findall(text.lower())))
    terms = {w: float(np.log((n + 0.5) / (clean[w] + 0.5))) for w, n in sorted(toxic.items())
             if n >= support and n >= precision * (n + clean[w])}
    return terms, {w for w, n in clean.items() if n > 1 and w not in terms}


@dataclass
class ToxicityModel:
    """The lexicon as an automaton, and the weights of the context features."""

    terms: dict[str, float]
    harmless: set[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES + 1))

    def __post_init__(self):
        self.automaton = TypoAutomaton(list(self.terms))

    def features(self, batch: list[str]) -> np.ndarray:
        """By text: strongest and summed strength of used terms, whether there are several, quoted terms,
        terms close together, misspelled ones, and the share of all in the words.
        """
        lowered = [t.lower() for t in batch]
        codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "replace"), "<u4")
        inside = np.concatenate([[False], IS_WORD[codes], [False]])
        edge = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edge[::2], edge[1::2]
        kind = self.automaton.match(codes, starts, ends)
        hits = np.flatnonzero(kind)
        word = lambda h: codes[starts[h]:ends[h]].tobytes().decode("utf-32-le")
        hits = np.array([h for h in hits if kind[h] == 2 or word(h) not in self.harmless], np.int64)
        text_ends = np.cumsum([len(t) + 1 for t in lowered])
        text = np.searchsorted(text_ends, starts[hits], side="right")
        bounds = np.concatenate([[0], text_ends])
        quotes = np.concatenate([[0], np.cumsum(IS_QUOTE[codes])])
        before = quotes[starts[hits]] - quotes[np.maximum(bounds[text], starts[hits] - QUOTE_CHARS)]
        after = quotes[np.minimum(bounds[text + 1], ends[hits] + QUOTE_CHARS)] - quotes[ends[hits]]
        quoted = (before % 2 == 1) & (after > 0)
        close = np.zeros(len(hits), bool)
        next_to = (np.diff(hits) <= NEAR_WORDS) & (text[1:] == text[:-1])
        close[1:] |= next_to
        close[:-1] |= next_to
        n = len(batch)
        count = lambda which: np.bincount(text[which], minlength=n).astype(float)
        exact = ~quoted & (kind[hits] == 2)
        used, typos = count(exact), count(~quoted & (kind[hits] == 1))
        strength = np.array([self.terms[word(h)] for h in hits[exact]], float)
        strongest = np.zeros(n)
        np.maximum.at(strongest, text[exact], strength)
        summed = np.bincount(text[exact], strength, n)
        words = np.bincount(np.searchsorted(text_ends, starts, side="right"), minlength=n)
        return np.stack([strongest, np.log1p(summed), used > 1, np.log1p(count(quoted)), np.log1p(count(close & ~quoted)),
                         np.log1p(typos), np.minimum(1, 20 * (used + typos) / np.maximum(words, 20))], 1).astype(float)

    def scores(self, batch: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.features(batch) @ self.weights[:-1] + self.weights[-1])))


def fit_toxicity_model(labelled: list[tuple[str, int]], steps: int = 30, decay: float = 0.5) -> ToxicityModel:
    """Lexicon from one half of the texts, weights (logistic regression by Newton steps) from the other.

    The final lexicon is that of all texts.
    """
    half = ToxicityModel(*learn_lexicon(labelled[::2]))
    x = np.concatenate([half.features([t for t, _ in labelled[1::2]]) if len(labelled) > 1
                        else np.zeros((0, FEATURES)), np.zeros((1, FEATURES))])
    x, y = np.column_stack([x, np.ones(len(x))]), np.array([*(label for _, label in labelled[1::2]), 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ half.weights))
        bend = (x * (p * (1 - p))[:, None]).T @ x + decay * np.eye(FEATURES + 1)
        half.weights -= np.linalg.solve(bend, x.T @ (p - y) + decay * half.weights)
    return ToxicityModel(*learn_lexicon(labelled), half.weights)


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Fit on at most ``most`` labelled documents that are not held out."""
    chosen = training_rows(labels.select("doc_id", "toxic").where("toxic IN (0, 1)"), "doc_id", most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL")
    return fit_toxicity_model([(r.text, r.toxic) for r in rows.orderBy("doc_id").collect()])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in by_bytes(batches):
            yield pa.record_batch([batch.column(0), pa.array(shared.value.scores(texts(batch)))], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, with the fold that the model never saw marked."""
    docs = read_table(spark, data_dir, "documents")
    found = score_toxicity(docs, learn_toxicity(docs, read_table(spark, data_dir, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))
